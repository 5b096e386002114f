-- Each submission with its place in the list or the reason for refusing it.
WITH screened AS (
    SELECT *, CASE
        WHEN coalesce(module_name, '') = '' THEN 'module_required'
        WHEN rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
    END AS reason
    FROM module_feedback
)
SELECT feedback_id, module_name, coalesce(rating, 3) AS rating, coalesce(comment, '') AS comment,
    reason IS NULL AS accepted, reason,
    CASE WHEN reason IS NULL
        THEN row_number() OVER (PARTITION BY reason ORDER BY submitted_at DESC, feedback_id DESC)
    END AS list_position
FROM screened
