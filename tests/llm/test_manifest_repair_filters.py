"""Manifests, conversation repair and address filters against brute force.

All texts, chat turns and addresses are made up for these tests.
"""

import heapq
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hotgrid.llm import merkle_manifest, url_filters, words
from hotgrid.llm.conversation_repair import audit_conversations, cheapest_edits, repair_reports, repaired_turns


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0]


ROWS = "id long, lang string, text string, position string, digest int, size long"


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_matches_a_tree_built_by_hand(spark, monkeypatch, fanout):
    monkeypatch.setattr(merkle_manifest, "BLOCK_ROWS", 9)  # so that groups span several blocks
    langs = ["en"] * 41 + ["de"] * 9 + [None] * 2 + ["", "é"]
    data = [(i, lang, None if i % 7 == 0 else f"t{i % 5}", "x", i, None) for i, lang in enumerate(langs)]
    data += data[:2]  # repeated rows are leaves of their own
    rows = spark.createDataFrame(data, ROWS).repartition(5)
    leaf = merkle_manifest.row_digest("id", "text")
    out = merkle_manifest.build_manifest(rows, leaf, "lang", "id", {"id": F.col("id"), "lang": F.col("lang")}, fanout)
    got = out.withColumn("folded", merkle_manifest.folded_root(F.col("leaf"), F.col("proof"))).collect()

    def leaf_of(row):
        return digest("".join("-" if v is None else f"{len(str(v))}:{v}" for v in (row[0], row[2])))

    groups = {}
    for row in sorted(data, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(leaf_of(row))
    subroots = {lang: fold(leaves, fanout) for lang, leaves in groups.items()}
    root = fold([subroots[lang] for lang in (None, "", "de", "en", "é")], fanout)
    assert sorted((r.id, r.leaf) for r in got) == sorted((r[0], leaf_of(r)) for r in data)
    assert all(r.subroot == subroots[r.lang] and r.root == root == r.folded for r in got)
    wrong = out.where(merkle_manifest.folded_root(F.sha2("leaf", 256), F.col("proof")) == F.col("root"))
    assert wrong.count() == 0


def test_empty_tables_give_empty_results(spark):
    rows = spark.createDataFrame([], ROWS)
    assert merkle_manifest.build_manifest(rows, F.sha2("text", 256), "lang", "id", {"id": F.col("id")}).count() == 0
    assert repair_reports(spark.createDataFrame([], TURNS)).count() == 0
    assert url_filters.filter_urls(spark.createDataFrame([], "url string"), []).count() == 0


def cheapest_by_cost_order(speakers: str, faults: str) -> tuple[int, str]:
    """All lists of edits by cost, then letters, until one gives a sound conversation."""
    may_follow = {"-": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "-")], set()
    while True:
        cost, edits, turn, last = heapq.heappop(queue)
        if turn == len(speakers) and last in "-a":
            return cost, edits
        if (turn, last) in done:
            continue
        done.add((turn, last))
        steps = [("I", 3, turn, s) for s in "ua"]
        if turn < len(speakers):
            steps.append(("D", 4, turn + 1, last))
            if faults[turn] != "x":
                cut = 3 * (faults[turn] == "t")
                steps += [("K", cut, turn + 1, speakers[turn])] + [("R", 3 + cut, turn + 1, s) for s in "ua"]
        for letter, price, then, speaker in steps:
            if letter == "D" or speaker in may_follow[last]:
                heapq.heappush(queue, (cost + price, edits + letter, then, speaker))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(5)
    for length in [*range(9)] * 40 + [60, 200]:
        speakers = "".join(rng.choices("uas-", weights=[5, 5, 1, 1], k=length))
        faults = "".join(rng.choices(".xt", weights=[6, 1, 1], k=length))
        assert cheapest_edits(speakers, faults) == cheapest_by_cost_order(speakers, faults)


TURNS = "conv_id long, turn long, role string, text string, audit string"


def test_repair_of_odd_conversations(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),  # sound
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 5, "assistant", "So."),  # repeated turn, four lost
        (3, None, None, None),  # nothing known
        (4, 0, "assistant", "Fine."), (4, 1, "assistant", "cut of"),
        (None, 1, "user", "Who?"),
    ]
    table = spark.createDataFrame([(*t, "x") for t in turns], TURNS)
    named = spark.createDataFrame([(1,), (9,), (2,), (3,), (4,), (None,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair_reports(table, named).collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hi?\nassistant:Hello."))
    assert got[2] == (4, 0, 1, 0, 1, 4, "KDK", digest("user:Why?\nassistant:So."))
    assert got[3] == (0, 1, 0, 0, 0, 4, "D", digest(""))
    assert got[4] == (0, 0, 0, 1, 1, 6, "RK", digest("user:Fine.\nassistant:cut of"))
    assert got[9] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert got[None] == (0, 0, 0, 0, 0, 3, "KI", digest("user:Who?\nassistant:"))
    written = repaired_turns(table, audit_conversations(table)).where("conv = '4'").orderBy("nth").collect()
    assert [(r.role, r.text) for r in written] == [("user", "Fine."), ("assistant", "cut of")]


def test_addresses_match_a_scan_of_all_rules(spark, tmp_path):
    rng = random.Random(2)
    hosts = [".".join(rng.choices(["a", "bb", "ccc", "net"], k=rng.randint(1, 3))) for _ in range(60)]
    paths = ["", "/", "/x", "/x/y", "/xé"]
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h in hosts for p in rng.sample(paths, 2)}.values())
    table = spark.createDataFrame([*rules, *rules, ("A.NET", None, "block")], "host string, path string, verdict string")
    segments = url_filters.write_filter(table, str(tmp_path / "rules"))
    tails = ["", "/", "/x/y/z?q=/", "/xé#/x", "?/x", "/y"]
    urls = [f"http://{h.upper()}{t}" for h in [*hosts, "q.bb.net", "other", ""] for t in tails] + [None, "", "a.net/x", "://", "http://a.net/\nx"]
    pages = spark.createDataFrame([(u, "old", 1) for u in urls], "url string, host string, entry int").repartition(3)
    for row in url_filters.filter_urls(pages, segments, default="unknown").collect():
        address = (row.url or "").partition("://")[2].partition("#")[0].partition("?")[0]
        host, slash, rest = address.partition("/")
        held = [r for r in rules if f".{host.lower()}".endswith(f".{r[0]}") and (slash + rest).startswith(r[1])]
        best = max(held, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
        want = (None, "unknown") if best is None else (best[0] + best[1], best[2])
        assert (row.host, row.path, row.rule, row.verdict) == (host.lower(), slash + rest, *want)


def test_equal_keys_are_told_apart_by_their_texts(spark, tmp_path, monkeypatch):
    segments = url_filters.write_filter(spark.createDataFrame([("a", "/", "block")], "host string, path string, verdict string"), str(tmp_path / "r"))
    stored_key = url_filters.key_of(url_filters.rule_entry("a", "/"))
    monkeypatch.setattr(url_filters, "key_of", lambda entry: stored_key)
    assert url_filters.look_up(segments, ["1:b/", "1:a/"]) == {"1:a/": "block"}


def test_other_work_frees_kept_caches():
    cache = {"piece": b"1"}
    words.keep_between_tasks(cache)
    words.WordScores(lambda new: [[0.0]] * len(new), 1)
    assert not cache
