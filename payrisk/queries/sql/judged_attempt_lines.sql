-- The payment lines of the attempts file with their header, their fields and a verdict.
WITH placed AS (
    SELECT rank() OVER (ORDER BY line_no) AS file_line,
        trim(translate(coalesce(line, ''), chr(13), ''), ' ') AS content
    FROM attempt_lines
), opening AS (
    SELECT file_line, content, rank() OVER (ORDER BY file_line) AS attempt_id
    FROM placed
    WHERE starts_with(content, 'BEGIN LAUNDERING ATTEMPT')
)
SELECT placed.file_line, attempt_id,
    regexp_extract(opening.content[25:], '^ - ([A-Z-]*)', 1) AS typology,
    trim(regexp_extract(opening.content, ':(.*)', 1), ' ') AS typology_detail,
    split(placed.content, ',') AS field,
    coalesce(regexp_full_match(placed.content,
        '[^,]+(,[0-9]{1,18},[^,]+){2}(,-?[0-9]+([.][0-9]+)?,[^,]*){2},[^,]*,[01]?')
        AND strftime(try_strptime(field[1], '%Y/%m/%d %H:%M'), '%Y/%m/%d %H:%M') = field[1],
        false) AS is_valid
FROM placed ASOF JOIN opening ON placed.file_line >= opening.file_line
WHERE placed.file_line <> opening.file_line AND placed.content <> ''
    AND NOT starts_with(placed.content, 'END LAUNDERING ATTEMPT')
