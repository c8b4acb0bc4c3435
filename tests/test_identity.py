import unicodedata

import pyarrow.parquet as pq

from hirelake.plans.identity import employee_identity_clusters
from tests.conftest import data_dir


def norm(s):
    return None if s is None else " ".join(unicodedata.normalize("NFC", s).split()).lower()


def brute_force(rows):
    """Union-find over distinct rows, written independently of the Spark job."""
    rows = sorted(set(rows), key=repr)
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    first = {}
    for i, r in enumerate(rows):
        keys = []
        if r[0] is not None:
            keys.append(("id", r[0]))
        n = norm(r[1])
        if r[2] is not None and n:
            keys.append(("nt", r[2], n))
        for k in keys:
            if k in first:
                parent[find(i)] = find(first[k])
            else:
                first[k] = i
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(find(i), []).append(i)
    out = {}
    for members in groups.values():
        ids = [rows[i][0] for i in members if rows[i][0] is not None]
        for i in members:
            out[rows[i]] = (min(ids) if ids else None, len(members))
    return out


def test_clusters_match_brute_force(spark):
    folder = data_dir("odd")
    table = pq.read_table(f"{folder}/hired_employees.parquet").to_pylist()
    rows = [(r["id"], r["name"], r["datetime"], r["department_id"], r["job_id"]) for r in table]
    want = brute_force(rows)
    got = {tuple(r[:5]): (r.cluster_id, r.cluster_size)
           for r in employee_identity_clusters(
               spark.read.parquet(f"{folder}/hired_employees.parquet")).collect()}
    assert got == want


def test_transitive_links(spark):
    # Made-up rows: 1 and 2 share name and time, 2 and 3 share an id.
    rows = [(10, "Ana Li", "2021-01-01T00:00:00Z", 1, 1), (None, " ana  LI", "2021-01-01T00:00:00Z", 2, 2),
            (None, "Bo", None, 1, 1), (7, "Cy", "2021-01-02T00:00:00Z", 1, 1),
            (7, "Cy", "2021-01-03T00:00:00Z", 1, 1), (5, "Cy", "2021-01-03T00:00:00Z", 1, 1),
            (None, "", "2021-01-01T00:00:00Z", 1, 1), (None, "", "2021-01-01T00:00:00Z", 2, 1)]
    df = spark.createDataFrame(rows, "id bigint, name string, datetime string, "
                                     "department_id bigint, job_id bigint")
    got = {tuple(r[:5]): (r.cluster_id, r.cluster_size)
           for r in employee_identity_clusters(df).collect()}
    assert got == brute_force(rows)
    assert got[rows[4]] == (5, 3)


def test_long_chain_of_links_is_one_component(spark):
    from hirelake.operators.components import connected_components
    size = 1000
    nodes = spark.range(size).toDF("node")
    edges = nodes.selectExpr("node", "node AS key").unionAll(
        nodes.selectExpr("node", "node + 1 AS key"))
    assert {r.label for r in connected_components(nodes, edges).collect()} == {0}


def test_fraction_after_a_line_feed_separator(spark):
    from pyspark.sql import functions as F

    from hirelake.functions.hire_time import iso_to_timestamp
    text = "2021-05-06\n07:08:09.25+01:00"
    got = spark.createDataFrame([(text,)], "t string").select(
        F.date_format(iso_to_timestamp(F.col("t")), "HH:mm:ss.SSS")).first()[0]
    assert got == "06:08:09.250"
