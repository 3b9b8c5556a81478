-- uses: duplicate_entries
SELECT table_name, workbook_id, unnest(row_nums[2:]) AS row_num, first_row_num,
       excess_clp / (copies - 1) AS excess_clp
FROM duplicate_entries
