"""The jobs. Each module holds DataFrame-to-DataFrame functions, ``run_*`` functions that
read the inputs from a folder of tables and optionally write the result, and reference
SQL (DuckDB dialect, over the tables registered as views) stating what each query returns."""
