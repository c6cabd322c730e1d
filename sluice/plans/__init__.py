"""End-to-end jobs over a data folder, one function per job taking ``(spark, base)``.

``base`` is a folder holding the landing-zone tables as Parquet
(``order_json_lines``, ``event_csv_lines``, ``passenger_csv_lines``,
``landed_files``, ``load_ledger``, ``feed_config``, ``employee_dim``,
``employee_updates``, ``unit_history``, ``unit_updates``).  Jobs that write
tables do so under a fresh folder of the session's work area.
"""
