-- year_window: the expected result, in DuckDB SQL over the delivered tables.
SELECT DISTINCT id, year FROM cause_deaths WHERE year BETWEEN 2014 AND 2023
