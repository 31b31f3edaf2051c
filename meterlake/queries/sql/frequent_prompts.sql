SELECT prompt_hash, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM bronze_prompts
GROUP BY prompt_hash
QUALIFY estimated_rows * 200 >= total_rows
