"""Connected components against a union-find computed in Python."""

from collections import defaultdict


from sensorlake.operators import graph
from sensorlake.plans import audits
from tests.oracle import data_dir, duckdb_rows


def union_find_groups(pairs, emails):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for e, s in pairs:
        union(("e", e), ("s", s))
    for e in emails:
        find(("e", e))
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    out = {}
    for nodes in members.values():
        es = sorted(n[1] for n in nodes if n[0] == "e")
        ss = [n for n in nodes if n[0] == "s"]
        for e in es:
            out[e] = (es[0], len(es), len(ss))
    return out


def test_long_chain_and_isolated_nodes(spark):
    # A chain e0-s0-e1-s1-...-e9 plus an e-mail without devices; made-up names.
    pairs = [(f"e{i}", f"s{i}") for i in range(9)] + [(f"e{i + 1}", f"s{i}") for i in range(9)]
    edges = spark.createDataFrame(pairs, "email string, serialNumber string")
    nodes = spark.createDataFrame([(f"e{i}",) for i in range(10)] + [("lonely",)], "email string")
    labels, serials = graph.bipartite_components(edges, nodes, "email", "serialNumber")
    got = {r.email: r.label for r in labels.collect()}
    assert got == {**{f"e{i}": "e0" for i in range(10)}, "lonely": "lonely"}
    assert {r.label for r in serials.collect()} == {"e0"}


def test_device_sharing_groups_matches_union_find(spark):
    folder = data_dir("odd")
    _, pairs = duckdb_rows(
        folder, "SELECT DISTINCT email, serialNumber FROM customer_landing WHERE email IS NOT NULL AND serialNumber IS NOT NULL"
    )
    _, emails = duckdb_rows(folder, "SELECT DISTINCT email FROM customer_landing WHERE email IS NOT NULL")
    expected = union_find_groups(pairs, [e[0] for e in emails])
    got = {r.email: (r.group_id, r.group_emails, r.group_serials) for r in audits.device_sharing_groups(spark, folder).collect()}
    assert got == expected


def test_device_sharing_groups_matches_reference_sql(spark):
    from tests.oracle import assert_same_rows

    folder = data_dir("sf0.001")
    assert_same_rows(audits.device_sharing_groups(spark, folder), folder, audits.DEVICE_SHARING_GROUPS_SQL)
