-- lenient_text_scan: the expected result, in DuckDB SQL over the delivered tables.
SELECT line_no, replace(text, chr(65533), '') AS text FROM dump_text
