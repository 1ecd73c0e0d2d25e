"""Connected components of clients through shared phones, against a union-find brute force."""

from __future__ import annotations

from factflow.operators.clients import client_phone_components
from factflow.sources.tables import read_table
from tests.compare import assert_same_rows, duck, spark_rows


def brute_components(rows):
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    clients = set()
    for client, phone in rows:
        if client is None:
            continue
        clients.add(client)
        find(("c", client))
        if phone is not None:
            a, b = find(("c", client)), find(("p", phone))
            if a != b:
                parent[a] = b
    groups: dict = {}
    for c in clients:
        groups.setdefault(find(("c", c)), []).append(c)
    out = []
    for members in groups.values():
        smallest = min(members, key=lambda m: m.encode("utf-8"))
        out.extend((m, smallest, len(members)) for m in members)
    return out


def test_components_match_union_find(spark, data_root):
    base = f"{data_root}/odd"
    rows = duck(base).execute("SELECT cliente.cpf, atendimento.telefoneDiscado FROM service_calls").fetchall()
    got = spark_rows(client_phone_components(read_table(spark, base, "service_calls")))
    assert_same_rows(got, brute_components(rows))


def test_components_on_made_up_chain(spark):
    # Made-up clients: a-b share p1, b-c share p2, d has no phone, e alone.
    rows = [("a", "p1"), ("b", "p1"), ("b", "p2"), ("c", "p2"), ("d", None), ("e", "p9"), (None, "p1")]
    df = spark.createDataFrame(
        [((None, None, None, None, None, None, p, None), (c,)) for c, p in rows],
        "atendimento struct<protocolo string, avaliacao string, duracao string, operador string, data string, status string, telefoneDiscado string, detalhes string>, cliente struct<cpf string>",
    )
    got = sorted(tuple(r) for r in client_phone_components(df).collect())
    assert got == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1)]
