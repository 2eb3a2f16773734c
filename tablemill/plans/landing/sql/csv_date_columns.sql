-- The columns that mostly hold dates of one written form.
-- uses: csv_records
WITH forms(date_form, shape) AS (
    VALUES ('YYYY-MM-DD', '\d{4}-\d\d-\d\d'),
        ('DD.MM.YYYY', '\d\d\.\d\d\.\d{4}'),
        ('MM/DD/YYYY', '\d\d/\d\d/\d{4}')
), days AS (
    SELECT *, try_strptime(cell, ['%Y-%m-%d', '%d.%m.%Y', '%m/%d/%Y'])::DATE AS parsed,
        if(regexp_full_match(cell, shape) AND year(parsed) >= 1600, parsed, NULL) AS day
    FROM csv_records, forms
)
SELECT file_id, column_no, date_form, count(day) AS date_cells,
    count(*) - count(day) AS other_cells, min(day) AS first_date, max(day) AS last_date
FROM days
GROUP BY file_id, column_no, date_form
HAVING date_cells > other_cells
