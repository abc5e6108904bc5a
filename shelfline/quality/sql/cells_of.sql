FROM (SELECT '$1' AS table_name, row_number() OVER (ORDER BY t) AS row_no, COLUMNS(*)::VARCHAR FROM $1 t)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_no))))
