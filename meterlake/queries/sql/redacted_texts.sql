-- The rows of the table "unredacted", which the enclosing query names, with their prompt redacted.
WITH around_emails AS (
    SELECT *, string_split_regex(prompt, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS parts
    FROM unredacted
), around_numbers AS (
    SELECT * EXCLUDE (parts), coalesce(len(parts) - 1, 0) AS emails,
        string_split_regex(array_to_string(parts, '[REDACTED_EMAIL]'), '\p{Nd}{5,}') AS pieces
    FROM around_emails
)
SELECT * EXCLUDE (pieces), coalesce(len(pieces) - 1, 0) AS numbers,
    array_to_string(pieces, '[REDACTED_NUMBER]') AS redacted
FROM around_numbers
