"""Near-duplicates, benchmark passages, shards, mixing and URL verdicts against brute force and odd rows. All rows are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logsieve.llm import decontaminate, mixing, queries, sharding, simhash, url_reputation

DOCS = "doc_id long, text string, source string"


def _words(draw: random.Random, n: int) -> str:
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    rows = [(k, _words(draw, 60), f"s{k % 3}") for k in range(20, 60)]
    rows += [(100 + k, rows[0][1], "s0") for k in range(30)]  # a group of copies
    rows += [(200 + k, rows[1][1].replace("w1", "W1") + f" tail{k}", None) for k in range(10)]
    rows += [(1, None, None), (2, "", "s1"), (3, " \n", "s1"), (4, "one", "s1"), (5, "ONE", "s1"), (None, "one", "s1"), (7, "x " * 100_000, "s2")]
    rows += [rows[3], rows[3]]  # repeated rows
    return spark.createDataFrame([(*r, "clash") for r in rows], f"{DOCS}, fingerprint string").repartition(5).cache()


def test_close_pairs_are_all_found(spark):
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for _ in range(4):
            near = p
            for bit in draw.sample(range(64), draw.randrange(5)):
                near ^= 1 << bit
            prints.add(near)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for distance in (0, 1, 2, 3, 4):
        expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
        assert {tuple(r) for r in simhash.close_pairs(table, distance).collect()} == expected


def test_groups_match_brute_force(docs):
    rows = docs.collect()
    prints = [simhash.fingerprint((r.text or "").encode()) & (1 << 64) - 1 for r in rows]
    group = list(range(len(rows)))
    for _ in rows:  # spread the smallest label until nothing changes
        spread = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
        if spread == group:
            break
        group = spread
    smallest = defaultdict(lambda: 1 << 60)
    for r, g in zip(rows, group):
        smallest[g] = min(smallest[g], r.doc_id if r.doc_id is not None else 1 << 60)
    expected = Counter((r.doc_id, f"{p:016x}", smallest[g]) for r, p, g in zip(rows, prints, group))
    assert Counter(map(tuple, simhash.near_duplicate_groups(docs).collect())) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect() if r.doc_id is not None) == Counter(set(smallest.values()) - {1 << 60})
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    draw = random.Random(6)
    a, b, c, d = (_words(draw, 60) for _ in range(4))
    rows = [(1, a, "s"), (2, b, "s"), (2, a, "s"), (None, a, "s"), (None, c, "s"), (None, c, "t"), (None, d, "s"), (3, b, "s"), (3, b, "s")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, DOCS).repartition(3))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (2, b), (None, c), (None, d)])


def test_benchmark_passages_with_edits_are_found(spark):
    draw = random.Random(9)
    items = [(k, _words(draw, draw.randint(8, 60))) for k in range(60)] + [(90, None), (91, ""), (92, "too short")]
    items.append((93, items[0][1]))  # an equal item
    rows, expected = [(1000, None, None), (1001, "", None), (1002, "w1 " * 5000, None)], set()
    for k, text in items[:60]:
        words = text.split()
        for _ in range(len(words) // 10):
            words[draw.randrange(len(words))] = "edited"
        rows.append((k, f"{_words(draw, 40)}\n{' '.join(words).upper()} {_words(draw, 40)}", None))
        rows.append((500 + k, _words(draw, 150), None))
        expected.add((k, k))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(rows, DOCS)
    for block in (20_000_000, 4_000):  # in one block and in several
        found = decontaminate.find_passages(table, benchmark, block).collect()
        pairs = {(r.doc_id, r.item_id) for r in found}
        assert len(pairs & expected) >= 0.97 * len(expected)
        assert pairs <= expected | {(0, 93)}
    assert all(abs(r.start - 40) <= 2 for r in found)
    clean = decontaminate.drop_contaminated(table, benchmark)
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - {p[0] for p in pairs}
    assert decontaminate.find_passages(table, benchmark.limit(0)).count() == 0


def test_passages_edited_at_one_end_are_found():
    draw = random.Random(11)
    items = [(k, _words(draw, draw.randint(15, 60))) for k in range(200)]
    index = decontaminate.PassageIndex(items)
    for at_end in (False, True):
        texts = []
        for _, text in items:
            words, most = text.split(), len(text.split()) // 5
            places = range(len(words) - 2 * most, len(words), 2) if at_end else range(0, 2 * most, 2)
            texts.append(" ".join("edited" if k in places else w for k, w in enumerate(words)) + f" {_words(draw, 30)}")
        found = index.find([None, *texts, ""])
        assert len(found) == len(texts) + 2 and found[0] == found[-1] == []
        assert sum(any(hit[0] == k for hit in found[k + 1]) for k, _ in items) >= 0.98 * len(items)


def test_passages_edited_or_cut_at_both_ends_are_found():
    draw = random.Random(12)
    items = [(k, _words(draw, draw.randint(20, 120))) for k in range(200)]
    index = decontaminate.PassageIndex(items)
    for put in ("edited", ""):
        texts = []
        for _, text in items:
            words, each = text.split(), len(text.split()) // 10
            ends = [put] * each
            texts.append(" ".join([_words(draw, 30), *ends, *words[each:-each], *ends, _words(draw, 30)]))
        found = index.find(texts)
        assert all([hit[0] for hit in hits] == [k] for (k, _), hits in zip(items, found))
        for (_, text), [(_, start, length, edits)] in zip(items, found):
            each, kept = len(text.split()) // 10, len(text.split()) - 2 * (len(text.split()) // 10)
            intact = 30 + (each if put else 0)
            assert edits <= 2 * each and start <= intact and start + length >= intact + kept


def test_edit_distance_to_a_prefix():
    item = np.array([1, 2, 3, 4])
    assert decontaminate.edit_distance(item, np.array([1, 2, 3, 4, 5])) == (0, 4)
    assert decontaminate.edit_distance(item, np.array([1, 3, 4, 5])) == (1, 3)
    assert decontaminate.edit_distance(item, np.array([], dtype=int)) == (4, 0)


def test_shards_are_stable_and_gapless(docs):
    rows = sharding.assign_shards(docs, 16).collect()
    assert len(rows) == docs.count()
    shard_by_id, slots = {}, defaultdict(list)
    for r in rows:
        assert shard_by_id.setdefault(r.doc_id, r.shard) == r.shard
        assert r.grown_shard in (r.shard, 16)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    keys = np.arange(100_000)
    moved = sharding.jump_hash(keys, 16) != sharding.jump_hash(keys, 17)
    assert abs(moved.mean() - 1 / 17) < 0.01
    assert sharding.assign_shards(docs.limit(0), 16).count() == 0
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("doc_id"), 0)


def test_targets_share_out_what_is_cut_off(spark):
    sizes = lambda rows: spark.createDataFrame(rows, "name string, size long")
    found = mixing.source_targets(sizes([("b", 10), (None, 500), ("a", 1000)]), (1, 2, 3)).collect()
    targets = {r.name: r.target for r in found}
    assert targets["b"] == 30 and targets[None] == pytest.approx(3 * targets["a"])
    assert sum(targets.values()) == pytest.approx(1510)
    assert {r.name: r.source for r in found} == {"a": 0, "b": 1, None: 2}
    assert mixing.source_targets(sizes([]), (1,)).count() == 0
    assert [r.target for r in mixing.source_targets(sizes([("a", 0), ("b", 0)]), (1,)).collect()] == [0, 0]


def test_targets_of_many_sources_match_sharing_step_by_step(spark):
    draw = random.Random(3)
    sizes = {f"site{k}": int(draw.paretovariate(0.5)) for k in range(20_000)}
    weights = (1, 2.5, 3, 0.25)
    weight = {name: weights[k % 4] for k, name in enumerate(sorted(sizes))}
    target, still, left = {}, set(sizes), sum(sizes.values())
    while still:
        level = left / sum(weight[s] for s in still)
        full = {s for s in still if weight[s] * level > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] if s in full else weight[s] * level for s in full or still}
        left -= sum(target[s] for s in full)
        still = still - full if full else set()
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "name string, size long").repartition(6), weights)
    assert {r.name: r.target for r in found.collect()} == pytest.approx(target)


def test_schedule_follows_the_shares_everywhere(spark):
    counts = [500, 1000, 2500, 1]
    sources = spark.createDataFrame([(k, n, sum(counts[:k])) for k, n in enumerate(counts)], "source long, n_slots long, first long")
    rows = mixing.slot_schedule(sources, sum(counts)).orderBy("slot").collect()
    assert len({r.slot for r in rows}) == 4001 and Counter(r.source for r in rows) == dict(enumerate(counts))
    for start in range(0, 4000, 400):
        part = Counter(r.source for r in rows[start:start + 400])
        assert abs(part[0] - 50) <= 4 and abs(part[2] - 250) <= 4
    ranks = defaultdict(list)
    for r in rows:
        ranks[r.source].append(r.rank)
    assert all(found == list(range(len(found))) for found in ranks.values())


def test_mix_reaches_its_targets(spark, docs):
    mix = mixing.mix_sources(docs, block_words=64)
    rows = mixing.words_taken(mix).collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((r.doc_id, len((r.text or "").split())) for r in docs.collect())
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 1 for (_, target), n in taken.items())
    again = mixing.words_taken(mixing.mix_sources(docs.repartition(3), block_words=64)).collect()
    assert Counter(map(repr, again)) == Counter(map(repr, rows))
    assert mixing.words_taken(mixing.mix_sources(docs.limit(0))).count() == 0
    blank = mixing.words_taken(mixing.mix_sources(docs.filter("doc_id IN (1, 2, 3)"))).collect()
    assert [r.taken for r in blank] == [0, 0, 0]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert max(Counter(r.doc_id for r in mixed.filter("doc_id BETWEEN 20 AND 22").collect()).values()) <= 3


def test_every_stretch_of_the_written_mix_has_the_shares(spark, tmp_dir):
    rows = [(k, f"s{k % 3}", "word " * (20 + k % 7)) for k in range(3000)] + [(9000, None, None), (None, "s1", "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    mixing.mixed_documents(docs).write.parquet(f"{tmp_dir}/mix")
    parts = sorted(Path(f"{tmp_dir}/mix").glob("*.parquet"))
    written = [row for part in parts for row in pq.read_table(part).to_pylist()]
    assert written[0]["doc_id"] is None
    for start in range(1, len(written) - 900, 450):  # 900 documents fill about 40 slots, in which a source has one or two too many at most
        words = Counter()
        for row in written[start:start + 900]:
            words[row["source"]] += len(row["text"].split())
        shares = [words[f"s{k}"] / sum(words.values()) for k in range(3)]
        assert shares == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.05)


def test_slots_replay_the_schedule(spark):
    """The n-th slot of a source takes the n-th block of its shuffled words, as a plain walk over the slots does."""
    docs = spark.createDataFrame([(k, f"s{k % 2}", "word " * (5 + k % 4)) for k in range(80)], "doc_id long, source string, text string")
    mix = mixing.mix_sources(docs, block_words=16)
    taken = sorted((r.slot, r.row.source, r.row.piece, r.row.nth, r.start, r.n_words) for r in mix.segments.collect())
    order = {k: sorted((r.row.piece, r.row.nth, r.size) for r in mix.rows.collect() if r.source == k) for k in (0, 1)}
    sources = {r.source: r for r in mix.sources.collect()}
    points, before = mixing.golden_points(sum(r.n_slots for r in sources.values()))
    assert before / points == pytest.approx((5 ** 0.5 - 1) / 2, abs=1 / points)
    walked = defaultdict(list)
    for slot in range(points):
        for source, r in sources.items():
            if r.first <= slot * before % points < r.first + r.n_slots:
                walked[source].append(slot)
    for source, rows in order.items():
        stream = [(piece, nth, at) for _ in range(3) for piece, nth, size in rows for at in range(size)][:round(sources[source].target)]
        block = -(-len(stream) // len(walked[source]))
        expected = [(slot, *stream[n * block + k]) for n, slot in enumerate(walked[source]) for k in range(len(stream[n * block:(n + 1) * block]))]
        assert sorted((slot, piece, nth, start + k) for slot, s, piece, nth, start, n in taken if s == source for k in range(n)) == sorted(expected)


def test_every_document_may_be_a_source_of_its_own(spark):
    docs = spark.createDataFrame([(k, f"site{k}", "word " * (k % 5)) for k in range(12_000)], "doc_id long, source string, text string")
    rows = mixing.words_taken(mixing.mix_sources(docs)).collect()
    assert len(rows) == 12_000 and all(abs(r.taken - r.target) <= 0.5 and r.source_size == r.size for r in rows)


def test_benchmark_blocks_find_the_same(spark):
    draw = random.Random(8)
    items = [(k, _words(draw, 12)) for k in range(9)]
    docs = spark.createDataFrame([(k, f"{_words(draw, 20)} {text} {_words(draw, 9)}", "x") for k, text in items] + [(99, None, "x")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*items, (None, None)], "item_id long, text string")
    for block_chars in (10**6, 200):
        found = decontaminate.find_passages(docs, benchmark, block_chars).collect()
        assert {(r.doc_id, r.item_id, r.start, r.edits) for r in found} == {(k, k, 20, 0) for k, _ in items}
        assert [r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark, block_chars).collect()] == [99]


def test_short_items_are_found_as_they_stand(spark):
    items = [(1, "Yes"), (2, "no no"), (3, "one two three four"), (4, "no no"), (5, ""), (6, None), (7, "a b c d e")]
    texts = {10: "yes two no no no three YES", 11: "one two three  four", 12: "one two", 13: "three four", 14: None, 15: "x a b c d e", 16: "yes " * 100_000}
    docs = spark.createDataFrame([(k, t, 0) for k, t in [*texts.items(), (13, texts[13])]], "doc_id long, text string, start int").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start, r.n_words, r.edits) for r in decontaminate.find_passages(docs, benchmark).collect()}
    expected = {(10, 1, 0, 1, 0), (10, 1, 6, 1, 0), (10, 2, 2, 2, 0), (10, 4, 2, 2, 0), (11, 3, 0, 4, 0), (15, 7, 1, 5, 0)}
    assert found == expected | {(16, 1, k, 1, 0) for k in range(100_000)}
    kept = lambda **how: sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark, **how).collect())
    assert kept() == [10, 11, 12, 13, 13, 14, 16]
    assert kept(fewest_words=1) == [12, 13, 13, 14]


def test_passages_match_a_search_of_every_window():
    """All documents' windows against all items by plain edit distance: the same documents hold the same items."""
    draw = random.Random(11)
    items = [(k, _words(draw, draw.choice((5, 9, 14, 25)))) for k in range(12)]
    texts = []
    for k in range(60):
        passage = items[k % 12][1].split()
        for _ in range(draw.randrange(0, len(passage) // 3 + 1)):
            passage[draw.randrange(len(passage))] = f"new{draw.randrange(99)}"
        texts.append(" ".join([_words(draw, draw.randrange(12)), *passage, _words(draw, draw.randrange(12))]))

    def edits(item: list[str], words: list[str]) -> int:
        row = [0] * (len(words) + 1)  # the passage may begin anywhere
        for i, word in enumerate(item, 1):
            row, last = [i], row
            for j, other in enumerate(words, 1):
                row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (word != other)))
        return min(row)

    found = decontaminate.PassageIndex(items).find(texts)
    for text, hits in zip(texts, found):
        near = {k: edits(item.split(), text.split()) for k, item in items}
        assert {k: n for k, _, _, n in hits} == {k: n for k, n in near.items() if n <= len(dict(items)[k].split()) // 5}


def test_registered_domains(spark):
    cases = {
        "a.b.example.co.uk": ("example.co.uk", "co.uk"), "example.com": ("example.com", "com"), "x.y.com": ("y.com", "com"), "co.uk": ("co.uk", "uk"),
        "localhost": ("localhost", "localhost"), "": ("", ""), "a..b": (".b", "b"), "notco.uk": ("notco.uk", "uk"),
    }
    hosts = spark.createDataFrame([(h,) for h in cases], "host string").withColumn("domain", url_reputation.domain_of(F.col("host")))
    assert {r.host: (r.domain, r.suffix) for r in hosts.withColumn("suffix", url_reputation.suffix_of(F.col("domain"))).collect()} == cases


def test_rules_and_parts_of_addresses(spark):
    cases = [
        ("https://WWW.Example.net/en/1?q=/x#y", "www.example.net", "/en/1", "example.net/en/"),
        ("http://a.example.com/de/", "a.example.com", "/de/", "example.com/de/"), ("http://example.net", "example.net", "", None),
        ("http://notexample.com/de/", "notexample.com", "/de/", None), ("http://x.org/fr/a", "x.org", "/fr/a", "org/fr/"),
        ("x://h\u00c4.net/a://b/", "h\u00c4.net", "/a://b/", "net/"), ("no scheme", "", "", None), (None, "", "", None),
    ]
    pages = spark.createDataFrame([(k, c[0], None) for k, c in enumerate(cases)], "page_id long, url string, good int")
    found = {r.page_id: r for r in url_reputation.judge_urls(pages, queries.URL_RULES).collect()}
    assert [(found[k].host, found[k].path, found[k].rule) for k in range(len(cases))] == [c[1:] for c in cases]
    assert all(r.verdict == queries.URL_RULES.get(r.rule, "allow") for r in found.values())
    assert url_reputation.judge_urls(pages.limit(0), queries.URL_RULES).count() == 0


def test_reputation_blocks_only_hosts_known_to_be_bad(spark):
    rows = [("http://bad.one.com/", 0)] * 60 + [("http://good.two.com/", 1)] * 60 + [("http://once.three.com/", 0)]
    rows += [(f"http://h{k}.four.com/", int(k % 5 > 0)) for k in range(50)] + [("http://new.one.com/", None)]
    pages = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "page_id long, url string, good int")
    found = {r.host: r for r in url_reputation.judge_urls(pages, {"net/": "block"}).collect()}
    assert {h for h, r in found.items() if r.verdict == "block"} >= {"bad.one.com"}
    assert found["once.three.com"].verdict == found["good.two.com"].verdict == "allow"
    assert found["bad.one.com"].share <= found["new.one.com"].share < found["good.two.com"].share


def test_pipeline_keeps_columns_and_applies_its_decisions(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    done = corpus_pipeline.run(spark, sf0001)
    assert done.columns == [*docs.columns, "shard"]
    ids = {r.doc_id for r in done.collect()}
    assert ids and ids <= {r.doc_id for r in docs.collect()}
    passages = {r.doc_id for r in queries.benchmark_passages(spark, sf0001).collect()}
    assert not ids & passages
