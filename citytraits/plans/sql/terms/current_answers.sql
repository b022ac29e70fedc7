-- Each user's latest usable answer.
-- uses: usable_answers
SELECT * FROM usable_answers
QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY scored_at DESC, response_id DESC) = 1
