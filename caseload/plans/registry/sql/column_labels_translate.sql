WITH listed AS (SELECT row_number() OVER ()::INT AS column_no, column_name FROM (DESCRIBE treatments))
SELECT column_no, column_name, coalesce(label_fr, upper(column_name)) AS header_fr,
    count(*) OVER (PARTITION BY header_fr) > 1 AS header_shared
FROM listed LEFT JOIN label_dictionary ON code = upper(column_name)
