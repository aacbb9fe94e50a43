-- The accepted messages, with their lists under the standard cleaning.
SELECT * EXCLUDE (has_blank) REPLACE (
    CASE WHEN has_blank OR lower(exclusions) = 'null' THEN NULL ELSE exclusions END AS exclusions,
    CASE WHEN has_blank OR lower(extras) = 'null' THEN NULL ELSE extras END AS extras
)
FROM (
    SELECT *, '' IN (trim(exclusions, ' '), trim(extras, ' ')) AS has_blank FROM accepted_messages
)
