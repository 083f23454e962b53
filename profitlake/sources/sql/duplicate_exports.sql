-- Groups of report exports with byte-identical content.
SELECT MIN(path) AS first_path, COUNT(*) AS copies, list_sort(list(path)) AS paths,
       MAX(octet_length(content)) AS length
FROM report_files
GROUP BY content
HAVING COUNT(*) > 1
