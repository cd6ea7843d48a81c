-- Evaluation questions: non-blank lines stripped of outer Unicode white space.
SELECT line_no, source_file, q AS question FROM (
    SELECT line_no, source_file,
           regexp_replace(line, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS q
    FROM eval_questions
) WHERE q <> ''
