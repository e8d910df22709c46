-- Every line of the order files, split by its file's header.
WITH split AS (
    SELECT file_name, line_no, if(
        regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+'),
        [
            nullif(if(field LIKE ',"%', replace(field[3:-2], '""', '"'), field[2:]), '')
            FOR field IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",]*)')
        ],
        NULL
    ) AS fields
    FROM order_csv_lines
    WHERE line_text <> ''
),
paired AS (
    SELECT
        line.file_name,
        line.line_no,
        if(len(line.fields) = len(header.fields), line.fields, NULL) AS cells,
        [lower(name) FOR name IN header.fields] AS names
    FROM split AS line
    LEFT JOIN split AS header ON header.file_name = line.file_name AND header.line_no = 1
    WHERE line.line_no > 1
)
SELECT
    file_name,
    line_no,
    if(cells IS NULL, 'malformed', 'ok') AS status,
    cells[list_position(names, 'order_id')] AS order_id,
    cells[list_position(names, 'user_id')] AS user_id,
    cells[list_position(names, 'eval_set')] AS eval_set,
    cells[list_position(names, 'order_number')] AS order_number,
    cells[list_position(names, 'order_dow')] AS order_dow,
    cells[list_position(names, 'order_hour_of_day')] AS order_hour_of_day,
    cells[list_position(names, 'days_since_prior_order')] AS days_since_prior_order
FROM paired
