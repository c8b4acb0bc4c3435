import datetime as dt

import pyarrow.parquet as pq
from tests.oracle import spark_rows


def land_in_batches(src, landing, prefix, order_col, n_files):
    """Split a table into arrival-ordered files, oldest first."""
    import os
    import time
    table = pq.read_table(src).sort_by(order_col)
    step = -(-table.num_rows // n_files)
    os.makedirs(landing, exist_ok=True)
    for i in range(n_files):
        pq.write_table(table.slice(i * step, step), f"{landing}/{prefix}_{i:03d}.parquet")
        time.sleep(0.05)


def same_bag(a, b):
    return sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_csv_files_load_as_they_land(spark, tmp_path):
    from hirelake.streaming import csv_arrival
    landing = tmp_path / "landing"
    landing.mkdir()
    import os
    import time
    # Made-up uploads: two jobs files (the newer wins), a bad departments
    # file and a file of unknown type.
    (landing / "jobs_1.csv").write_text("1;Analyst\n2;Dev\n")
    time.sleep(0.05)
    (landing / "jobs_2.csv").write_text("1;Analyst\n2;Developer\n3;\n")
    (landing / "departments_1.csv").write_text("1;Sales\nid;department\n")
    (landing / "Jobs_upper.csv").write_text("9;X\n")
    os.utime(landing / "jobs_1.csv", (1_600_000_000, 1_600_000_000))
    db = "arrival_db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tmp_path}/db'")
    root = str(tmp_path / "out")
    for _ in range(2):
        csv_arrival.start_csv_arrival_stream(spark, str(landing), db, root,
                                             str(tmp_path / "ckpt")).awaitTermination()
    outcomes = {r.path.rsplit("/", 1)[-1]: (r.outcome, r.rows_loaded)
                for r in csv_arrival.arrival_outcomes(spark, root).collect()}
    assert outcomes == {"jobs_2.csv": ("loaded", 3), "jobs_1.csv": ("superseded", None),
                        "departments_1.csv": ("bad_row", None),
                        "Jobs_upper.csv": ("unknown_file_type", None)}
    assert sorted(tuple(r) for r in spark.table(f"{db}.jobs").collect()) == \
        [(1, "Analyst"), (2, "Developer"), (3, None)]
    assert spark.table(f"{db}.departments").count() == 0
