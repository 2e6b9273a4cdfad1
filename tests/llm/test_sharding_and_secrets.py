"""Shards by bytes, and secrets in text.  Credentials here are made up."""

import random
import re
import string

import pytest

from tests.llm.samples import awkward, documents, prose
from voxdesk.llm.secret_scan import find_secrets, masked
from voxdesk.llm.sharding import shard_documents, write_shards


def test_shards_are_even_and_gapless(spark):
    docs = documents(spark, [(i, prose(5 + i * 31 % 200, i)) for i in range(600)])
    found = shard_documents(docs, shards=7).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 600 and len(sizes) == 7
    assert sizes.max() - sizes.min() < 0.1 * sizes.mean()
    for _, members in found.groupby("shard"):
        assert sorted(members["slot"]) == list(range(len(members)))


def test_small_groups_of_copies_stay_together_and_heavy_ones_are_divided(spark):
    rows = [(i, prose(40, i // 2)) for i in range(2000)] + [(10_000 + i, "the same text " * 10) for i in range(1500)]
    found = shard_documents(documents(spark, rows), shards=6).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() < 1.05 * sizes.mean()
    pairs = found[found["doc_id"] < 2000].groupby("text_crc32")["shard"].nunique()
    assert (pairs == 1).all()
    assert found[found["doc_id"] >= 10_000]["shard"].nunique() > 1


def test_shards_of_awkward_rows(spark, tmp_path):
    docs = awkward(spark)
    found = shard_documents(docs, target_bytes=60_000).toPandas()
    assert len(found) == docs.count()
    assert found.loc[found["doc_id"] == 2, "size"].tolist() == [8]
    assert shard_documents(docs.limit(0), shards=3).count() == 0
    with pytest.raises(ValueError):
        shard_documents(docs)
    unique = docs.where("doc_id > 1")
    write_shards(unique, shard_documents(unique, shards=2), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == unique.count()


ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def expected(text):
    found = []
    for rank, (kind, pattern, group, least) in enumerate((("assign", ASSIGN, 2, 12), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
                                                          ("hex", re.compile("[0-9a-f]+"), 0, 16))):
        found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text or "") if len(m.group(group)) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_known_forms_equal_regular_expressions(spark):
    draw = random.Random(4)
    parts = ["password", "Token", "api_key", "apikey", "=", ": ", '"', "'", " ", "AKIA", "ABCDEFGH1234", "deadbeef", "0123456789abcdef",
             "é", "😀", "\n", "secretvalue", "x_.-/+", "token:secret:abcdefghijklmnop", "k"]
    rows = [(i, "".join(draw.choice(parts) for _ in range(draw.randint(0, 25)))) for i in range(1500)]
    docs = documents(spark, rows).unionByName(awkward(spark))
    want = sorted((r.doc_id or -1, expected(r.text)) for r in docs.collect())
    got = sorted((r.doc_id or -1, [tuple(s) for s in r.known]) for r in find_secrets(docs).collect())
    assert got == want


def test_random_strings_are_found_and_names_are_not(spark):
    draw = random.Random(3)
    key = lambda letters, n: "".join(draw.choice(letters) for _ in range(n))
    secrets = [key(string.ascii_letters + string.digits + "+/", 40) for _ in range(30)]
    names = ["InternationalBusinessMachines2024Report", "some_long_identifier_name_v2_final_123", "2024-01-02-2024-02-03-report",
             "a" * 5000 + "123"]
    rows = [(i, f"see {s} there") for i, s in enumerate(secrets + names)]
    found = {r.doc_id: r.spans for r in find_secrets(documents(spark, rows)).collect()}
    hits = [i for i in range(30) if [tuple(s) for s in found[i]] == [(4, 44, "random")]]
    assert len(hits) >= 27
    assert not any(s.kind == "random" for i in range(30, 34) for s in found[i])
    assert find_secrets(documents(spark, [])).count() == 0


def test_random_strings_with_few_digits_are_found(spark):
    draw = random.Random(9)
    key = lambda letters, n: "".join(draw.choice(letters) for _ in range(n))
    secrets = [key(string.ascii_letters, 40) for _ in range(30)] + [key(string.ascii_letters + "+/", 38) + "7" + key("+/Qx", 1) for _ in range(30)]
    plain = ["InternationalBusinessMachinesAnnualReport", "some_long_identifier_name_without_digits", "docs/guides/getting-started/installation",
             "donaudampfschifffahrtsgesellschaft", "-" * 60, "2024-01-02-2024-02-03", "THE_LARGEST_NUMBER_OF_ROWS_ALLOWED"]
    rows = [(i, f"see {s} there") for i, s in enumerate(secrets + plain)]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(documents(spark, rows)).collect()}
    hits = [found[i] == [(4, 44, "random")] for i in range(60)]
    assert sum(hits[:30]) >= 27 and sum(hits[30:]) >= 27
    assert not any(found[i] for i in range(60, len(rows)))


def test_mask_covers_overlapping_spans(spark):
    docs = documents(spark, [(1, "é token = 0123456789abcdef0123 end"), (2, "plain"), (3, None)])
    found = find_secrets(docs, whole_rows=True).select("doc_id", masked("document.text", "spans").alias("t"))
    assert {r.doc_id: r.t for r in found.collect()} == {1: "é [secret] end", 2: "plain", 3: None}
