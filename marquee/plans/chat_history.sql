-- Every chat question with the answered pairs of its session since the last reset.
WITH turns AS (
  SELECT DISTINCT conv_id, turn, role, text FROM chat_turns WHERE role <> 'system'
), marked AS (
  SELECT *, coalesce(role = 'user' AND lower(text) = 'reset', false) AS is_reset,
         lead(role) OVER (PARTITION BY conv_id ORDER BY turn) AS next_role,
         lead(text) OVER (PARTITION BY conv_id ORDER BY turn) AS next_text
  FROM turns
), epochs AS (
  SELECT *, sum(CAST(is_reset AS INTEGER)) OVER (PARTITION BY conv_id ORDER BY turn) AS epoch FROM marked
), questions AS (
  SELECT conv_id, turn, epoch, text,
         CASE WHEN next_role = 'assistant' THEN 'Human: ' || text || chr(10) || 'Assistant: ' || next_text END AS pair
  FROM epochs
  WHERE role = 'user' AND text IS NOT NULL AND NOT is_reset
)
SELECT conv_id, CAST(turn AS INTEGER) AS turn, text AS question,
       coalesce(string_agg(pair, chr(10) ORDER BY turn) OVER w, '') AS history,
       CAST(count(pair) OVER w AS INTEGER) AS pairs
FROM questions
WINDOW w AS (PARTITION BY conv_id, epoch ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
