WITH RECURSIVE flagged AS (
    SELECT DISTINCT prompt_id, user_id, prompt_hash FROM bronze_prompts
    WHERE prompt_id IN (SELECT prompt_id FROM bronze_responses WHERE flags.prompt_injection)
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM flagged a JOIN flagged b USING (prompt_hash)
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.user_id, links.other FROM reached JOIN links ON links.user_id = reached.other
), members AS (
    SELECT * FROM flagged
    JOIN (SELECT user_id, min(other) AS campaign_id FROM reached GROUP BY ALL) USING (user_id)
), sizes AS (
    SELECT campaign_id, count(DISTINCT user_id) AS campaign_users,
        count(DISTINCT prompt_hash) AS campaign_texts
    FROM members
    GROUP BY ALL
)
SELECT user_id, campaign_id, campaign_users, campaign_texts,
    count(DISTINCT prompt_id) AS flagged_calls
FROM members JOIN sizes USING (campaign_id)
GROUP BY ALL
