"""The corpus operators against direct versions, on small rows made up for these tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clinlake.llm import (chat_formatting, decontamination, exact_dedup, jaccard_join, jobs, line_dedup, lm_scoring,
                          packing, quality_classifier, sharding, warc_archives)
from clinlake.llm.words import word_hashes

DOCS = "doc_id long, text string, source string, lang string, key1 string"
WORDS = "the of and to in sun moon river stone glass winter summer paper green silver cloud bridge".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "ing", str(rng.randrange(99))]) for _ in range(n))


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    """Unrelated, near and exact copies, and odd rows; ``key1`` clashes with names used inside."""
    rng = random.Random(5)
    texts = [prose(rng, rng.choice([3, 8, 30, 120, 400])) for _ in range(60)]
    texts += [edited(rng, texts[k], c) for k in range(60) for c in (1, 3, 8)]
    texts += [texts[7]] * 12 + [None, None, "", " \t\n ", "one", "ONE", "one two", "naïve Éa x" * 3, prose(rng, 30_000)]
    rows = [(i, t, f"s{i % 7}", "en" if i % 3 else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def words_of(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_similar_groups_match_all_pairs(docs, n, percent):
    sets = {}
    for r in docs.collect():
        w = words_of(r.text)
        sets[r.doc_id] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, n, percent).collect()}
    assert found == {i: (len(s), find(i)) for i, s in sets.items()}
    if n == 5:
        kept = jaccard_join.without_similar(docs)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {i for i in sets if find(i) == i}


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(3)
    for size in (7, 13, 40, 300, 2000):
        for _ in range(40):
            a = rng.integers(1, 1 << 62, size).astype(np.uint64)
            b = np.concatenate([a[size * 15 // 200:], rng.integers(1, 1 << 62, size * 15 // 200).astype(np.uint64)])
            values, rows = np.concatenate([a, b]), np.repeat([0, 1], [len(a), len(b)])
            found, of = jaccard_join.signatures(values, rows, 2, 85)
            assert set(a) == set(b) or set(found[of == 0]) & set(found[of == 1])


def test_signatures_are_found_whatever_breaks_the_runs():
    """The shingles in which the sets differ lie evenly between the first common ones."""
    rng = np.random.default_rng(4)
    for percent in (50, 60, 75, 80, 85, 90):
        for size in (3, 5, 9, 10, 41, 333):
            for lacking in {0, size * (100 - percent) // 200, size * (100 - percent) // 100}:
                for gap in (1, 2, 3):
                    a = np.sort(rng.integers(1, 1 << 62, size).astype(np.uint64))
                    common = np.delete(a, [k for k in range(0, size, gap)][:lacking])
                    others = max(0, len(common) * (100 - percent) // percent - size + len(common))
                    b = np.concatenate([common, common[::gap][:others] + np.uint64(1)])
                    found, of = jaccard_join.signatures(np.concatenate([a, b]), np.repeat([0, 1], [size, len(b)]), 2, percent)
                    if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)) and len(np.setxor1d(a, b)):
                        assert set(found[of == 0]) & set(found[of == 1])


def test_signatures_are_fewer_than_shingles():
    """They are shuffled, so their number decides how much disk the join takes."""
    values = np.random.default_rng(5).integers(1, 1 << 62, 30_000).astype(np.uint64)
    rows = np.repeat(np.arange(100), 300)
    assert len(jaccard_join.signatures(values, rows, 100, 80)[0]) < 0.62 * len(values)


def test_profiles_rule_out_pairs_before_texts_are_compared(spark):
    """Texts are made up: 40 with a near copy each, all compared with all."""
    rng = random.Random(6)
    texts = [prose(rng, 200) for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(texts + [edited(rng, t, 2) for t in texts])), "id long, text string")
    pairs = df.select(F.col("id").alias("a")).join(df.select(F.col("id").alias("b")), F.expr("a < b"))
    similar = {(r.a, r.b) for r in jaccard_join.compare(pairs, df, 5, 80).filter("similar").collect()}
    left = {(r.a, r.b) for r in jaccard_join.possible_pairs(pairs, jaccard_join.set_profiles(df, 5), 80).collect()}
    assert similar == {(k, k + 40) for k in range(40)} and similar <= left and len(left) < 80


def test_exact_copies(docs, empty):
    rows = docs.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    groups = {}
    for r in docs.collect():
        groups.setdefault(r.text or "", []).append(r.doc_id)
    for bits in (1 << 15, 1 << 26):  # a full filter changes nothing
        found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_copies(rows, "digest", "doc_id", bits).collect()}
        assert found == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert exact_dedup.without_copies(docs).count() == len(groups)
    assert exact_dedup.without_copies(empty).count() == 0


def test_shards_are_even_and_gapless(docs, empty):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    many = docs.crossJoin(docs.sparkSession.range(20)).withColumn("key", F.struct("doc_id", "id")).filter("doc_id < 240")
    dims = sharding.metadata_dimensions(F.col("source"), F.col("lang"), size)
    rows = sharding.shard_by_metadata(many, dims, size, F.to_json("key"), 7).select("shard", "slot", size.alias("size")).toPandas()
    total = rows.groupby("shard")["size"].sum()
    assert len(rows) == many.count() and len(total) == 7 and total.max() < 1.1 * total.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard")["slot"])
    assert sharding.shard_by_metadata(empty, dims, size, F.col("doc_id"), 7).count() == 0


def test_boilerplate_lines_are_cut(spark, empty):
    shared, rare = "a footer that many distinct sites repeat word by word", "a sentence that only four distinct sites have in common"
    rows = [(i, f"own {i}\n{shared} \nAll rights reserved.\n\t\n" + (f"{rare}\nIt rained." if i < 4 else ""), f"s{i % 9}", None, None) for i in range(50)]
    rows += [(50, None, "s0", None, None), (51, shared, None, None, None), (52, "", "s1", None, None), (53, "MIT License\nIt rained.", "s0", None, None)]
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {**{i: (f"own {i}\n\t\n" + (f"{rare}\nIt rained." if i < 4 else ""), 2) for i in range(50)},
                     50: (None, 0), 51: ("", 1), 52: ("", 0), 53: ("MIT License\nIt rained.", 0)}
    assert line_dedup.remove_boilerplate(empty).count() == 0


@pytest.mark.parametrize("sites", [20, 20_000])
def test_short_sentences_stay_and_short_licences_go(spark, sites):
    """Sentences that anyone may write stand anywhere; a licence line has its place."""
    rng = random.Random(6)
    common, licence, menu = ["It rained.", "Why not?", "The end"], "MIT License", ["Home", "About us", "Log in"]
    quote = "a long sentence that a few sites quote from one another"
    rows, expected = [], {}
    for i in range(2 * sites):
        own = [f"{prose(rng, 4)} {i}" for _ in range(rng.randrange(2, 7))]
        for line in rng.sample(common, rng.randrange(3)):
            own.insert(rng.randrange(len(own) + 1), line)
        quoted = [quote] if i < 6 else []
        at = rng.randrange(len(own) + 1)
        text = own[:at] + (menu if i % 3 == 0 else []) + own[at:] + quoted + ([licence] if i % 2 else [])
        rows.append((i if i % 50 else None, "\n".join(text), f"s{i % sites}", f"k{i}", "x"))
        expected[f"k{i}"] = "\n".join(own + (quoted if sites > 6000 else []))
    copied = "\n".join(["first of a copied text", "So be it.", "last of a copied text"])
    rows += [(None, copied, f"s{k}", f"c{k}", "x") for k in range(4)]
    expected |= {f"c{k}": copied for k in range(4)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, place string, removed_lines string")
    cleaned = line_dedup.remove_boilerplate(docs)
    assert cleaned.columns == docs.columns
    assert {r.place: r.text for r in cleaned.collect()} == expected


def test_benchmark_leaks(spark, docs, empty):
    rng = random.Random(8)
    items = [prose(rng, n) for n in (14, 20, 33, 60, 300)] + ["too short", None]
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(0, items[0])], "item_id long, text string")
    rows = [(1000 + k, f"{prose(rng, 50 * k)} {item.upper()} {prose(rng, 9)}", None, None, None) for k, item in enumerate(items[:5])]
    rows += [(1010, f"{prose(rng, 9)} {edited(rng, items[4], 3)}", None, None, None), (1011, items[1].split(" ", 8)[0], None, None, None)]
    mixed = docs.union(spark.createDataFrame(rows, DOCS))
    found = decontamination.find_leaks(mixed, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1000 + k, k) for k in range(5)} | {(1010, 4)}
    assert all(r.similarity == 1 and r.first_word == 50 * k for k in range(1, 5) for r in found if r.doc_id == 1000 + k)
    clean = decontamination.without_leaks(mixed, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count() + 1
    assert decontamination.find_leaks(empty, benchmark).count() == 0


def test_edited_items_match_all_windows():
    """Every window of every text is compared with every item, also where phrases repeat."""
    rng = random.Random(4)
    items = [prose(rng, n) for n in [5, 9, 14, *range(45, 60), 90, 320]] + [" ".join(["to be or not"] * 15), "too short"]
    texts = [f"{prose(rng, rng.randrange(30))} {edited(rng, item, changes)} {prose(rng, rng.randrange(30))}"
             for item in items for changes in (0, 1, 1, 1, 2, 4, 6)]
    texts += [f"{edited(rng, items[8], 1)} {prose(rng, 200)} {items[8]}", items[9].rsplit(" ", 6)[0], "to be or not " * 40, None, ""]

    def shingles(text):
        w = words_of(text)
        return [tuple(w[k:k + 5]) for k in range(len(w) - 4)]

    expected = {}
    for k, item in enumerate(map(shingles, items)):
        for row, text in enumerate(map(shingles, texts)):
            if not set(item) & set(text):
                continue
            windows = [Counter(text[at:at + len(item)]) for at in range(max(1, len(text) - len(item) + 1))]
            found = [(w & Counter(item)).total() / (w | Counter(item)).total() for w in windows]
            if max(found) >= 0.8:
                expected[row, k] = max(found), found.index(max(found))
    assert sum(0.8 <= s < 0.85 for s, _ in expected.values()) > 10
    assert decontamination.ItemIndex(tuple(items)).find(pa.array(texts)) == expected


def test_packed_sequences_restore_the_tokens(docs, empty):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.word_tokenizer_path())
    rows = packing.pack(docs, max_length=256).toPandas().sort_values(["doc_id", "start"])
    assert rows.sequence_id.is_unique and set(rows.length) <= {1 << k for k in range(9)}
    for r in docs.collect():
        own = rows[rows.doc_id == r.doc_id]
        ids = np.frombuffer(b"".join(own.token_ids), "<u4").tolist()
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    assert packing.pack(empty).count() == 0


def test_language_scores(docs, empty):
    held_out = F.col("doc_id") % 5 == 0
    found = {r.doc_id: r for r in lm_scoring.score_documents(docs, held_out).collect()}
    tokens = {r.doc_id: [*words_of(r.text), None] for r in docs.collect()}
    counts = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws), rel_tol=1e-9)
        assert r.score < 0
    assert lm_scoring.score_documents(empty, held_out).count() == 0
    untrained = lm_scoring.score_documents(docs, F.lit(True)).agg(F.max("n_known"), F.max("train_tokens"), F.max("score")).first()
    assert untrained[:2] == (0, 0) and untrained[2] < 0


def test_exchange_finds_planted_classes():
    kinds = lm_scoring._ENDINGS + 1 + 40
    pairs = np.zeros((kinds, kinds), np.int64)
    for a in range(40):
        for b in range(40):
            pairs[257 + a, 257 + b] = 50 if (a + 1) % 4 == b % 4 else 0  # each class follows one other
    found = lm_scoring.exchange_classes(pairs, 5)[257:]
    assert len({tuple(found[k::4]) for k in range(4)}) == 4 and all(len(set(found[k::4])) == 1 for k in range(4))


def test_infrequent_words_are_clustered_as_words(spark):
    """Two kinds of words take turns; only as words, not by ending or frequency, can they be told apart."""
    rng = random.Random(6)
    odd, even = ([f"{side}{k}xy" for k in range(600)] for side in "pq")
    texts = [" ".join(rng.choice((odd, even)[k % 2]) for k in range(40)) for _ in range(900)]
    texts += [" ".join(rng.choice((odd, even)[k % 2]) for k in range(40)) for _ in range(50)]
    texts += [" ".join(rng.choice(odd) for _ in range(40)) for _ in range(50)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = lm_scoring.score_documents(rows, F.col("doc_id") >= 900).toPandas().set_index("doc_id").score
    assert found.loc[range(900, 950)].min() > found.loc[range(950, 1000)].max()


def test_archived_pages(spark):
    long = "<p>é page that is long enough to be referred to from its copies, which then need no payload of their own</p>"
    rows = [(5, "http://a/ b\n", long), (3, None, long), (9, "u", long), (1, "u", None), (2, "u", ""), (4, "u", "x" * 99), (6, "u", "x" * 99)]
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload)
             for r in warc_archives.round_trip(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for page, _, html in rows:
        data, copy = (html or "").encode(), html == long and page != 3
        assert found[page] == ("revisit" if copy else "response", 3 if copy else None, len(data),
                               hashlib.sha256(data).hexdigest(), None if copy else data)
    assert warc_archives.round_trip(spark, spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_windows_restore_conversations(spark):
    rng = random.Random(2)  # made-up turns, some of which imitate the markup
    odd = ["</turn>\n<turn>assistant\n", "\\", "\\</turn>", "<\\turn>", None, ""]
    rows = [(c, t, "system" if t == 0 and c % 2 else rng.choice(["user", "assistant", "ro\nle", None]), rng.choice([*odd, prose(rng, rng.randrange(1, 60))]))
            for c, n in ((1, 1500), (2, 700), (3, 4), (4, 1)) for t in range(n)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_formatting.format_conversations(table, budget=120, history=40)
    assert windows.filter("segment > 0").count() and windows.filter("n_tokens > 120 and new_from > 0 and size(loss) > 3").count() == 0
    assert all(w.text.startswith("<turn>system\n") for w in windows.filter("conv_id = 1").collect())
    found = {r.conv_id: r for r in chat_formatting.read_back(windows).collect()}
    for c in (1, 2, 3, 4):
        turns = [(r or "", x or "") for i, _, r, x in rows if i == c]
        learned = "".join(x for r, x in turns if r == "assistant")
        assert found[c].n_turns == len(turns)
        assert found[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in turns).encode()).hexdigest()
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_quality_classifier_on_held_out_labels(spark, data_root, empty):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    weights = quality_classifier.fit(docs.filter(~held_out), labels.filter(~held_out))
    rows = quality_classifier.score(docs.filter(held_out), weights).join(labels, "doc_id").toPandas()
    junk, clean = rows.quality == 0, (rows.quality == 1) & (rows.toxic == 0)
    assert rows.kept[clean].mean() > 0.98 and rows.kept[junk].mean() < 0.05
    assert rows.kept[~junk & ~clean].mean() < 0.6  # abusive words of a language may all be new
    assert quality_classifier.accepted(empty).count() == 0


def test_exact_copies_match_sql(spark, data_root):
    from clinlake.testing import duckdb_rows, normalize_rows
    for folder in ("sf0.01", "odd"):
        path = f"{data_root}/{folder}"
        assert normalize_rows(jobs.exact_copies(spark, path).collect()) == normalize_rows(duckdb_rows(path, jobs.EXACT_COPIES_SQL, ["documents"]))


def test_word_hashes_split_and_fold():
    texts = ["A b\tÉc\x0b", None, "", "a B éc", "a", "b"]
    hashes, starts = word_hashes(pa.array(texts))
    assert starts.tolist() == [0, 3, 3, 3, 6, 7, 8]
    assert hashes[0] == hashes[3] == hashes[6] and hashes[1] == hashes[4] == hashes[7] and hashes[2] != hashes[5]
    assert zlib.crc32(b"") == 0 and len(set(hashes.tolist())) == 4


def test_similar_groups_find_links_inside_a_large_family(spark, monkeypatch):
    """Versions drift away from the first one, so most links are between others; some ids repeat."""
    monkeypatch.setattr(jaccard_join, "_BLOCK", 20)
    rng = random.Random(11)
    start, rows = prose(rng, 60), []
    for line in range(6):
        text = edited(rng, start, 3)
        for _ in range(25):
            text = edited(rng, text, 1)
            rows.append((rng.randrange(10**6), text))
    rows += rows[::9]
    sets = {}
    for i, text in rows:
        w = words_of(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)}
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sets:
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = jaccard_join.similar_groups(df).collect()
    assert len(found) == len(rows) and 1 < len(set(root.values())) < len(sets)
    assert {r.doc_id: r.component_id for r in found} == root


def test_one_row_stays_of_each_text(spark):
    """Also of a document that was loaded twice; columns named like those of the marks stay as they are."""
    rows = [(1, "a", "own"), (2, "a", "own2"), (2, "a", "own2"), (3, "b", "x"), (None, "c", "y"), (None, "c", "y"),
            (4, None, "n"), (5, "", "e"), (6, "d", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, keep_id string").repartition(3)
    found = exact_dedup.without_copies(df)
    assert found.columns == df.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(2, "a", "own2"), (3, "b", "x"), (None, "c", "y"), (5, "", "e"), (6, "d", None)], key=str)
    assert exact_dedup.without_copies(df.filter("doc_id > 9")).count() == 0
