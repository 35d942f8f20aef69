"""The corpus operators against brute force on small tables made up for the tests."""

import collections
import glob
import hashlib
import random
import re
import tempfile

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tillroll.llm import (
    byte_bpe, components, exact_dedup, line_quality, ngram_join, repeated_passages, source_mixing, suffix_array,
    token_counts, training_order, url_filter,
)
from tillroll.llm.shingles import shingle_sets

WORDS = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, source string, salt string, digest long, size int, row int"


def documents():
    """Made-up texts: copies, near copies, shared passages, odd and very long ones."""
    r = random.Random(3)
    words = ["".join(r.choices("abcdeö ñ".replace(" ", ""), k=r.randint(1, 8))) for _ in range(400)]
    texts = [" ".join(r.choices(words, k=r.randint(1, 200))) for _ in range(40)]
    for t in texts[:12]:
        copy = t.split()
        for _ in range(r.randint(0, 4)):
            copy[r.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    passage = " ".join(words[:60])
    texts += [f"{t}\n{passage}\n{t[:50]}" for t in texts[20:28]]
    texts += [texts[0]] * 9 + ["", " \t\n", None, None, "one", "ONE", "a b c d", "ab" * 3000, "日本語 🙂 \x00\x1c x", "w " * 9000]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "b", "a", "c"][i % 4], "x", 1, 2, 3) for i, t in enumerate(documents())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows, NULL ids and NULLs in every column."""
    rows = [(1, "a b c d e f", "s", *[None] * 4)] * 3 + [(None,) * 7] * 2 + [(None, "a b c d e f", None, *[None] * 4)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_by_id(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text) % 3], ids=["sha256", "colliding"])
def test_copies_share_the_largest_id(docs, digest):
    ids = collections.defaultdict(list)
    for i, t in enumerate(documents()):
        ids[t or ""].append(i)
    expected = {
        i: (max(same), len(same), i == max(same), hashlib.sha256(t.encode()).hexdigest()) for t, same in ids.items() for i in same
    }
    assert rows_by_id(exact_dedup.copy_groups(docs, digest)) == expected
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(same) for same in ids.values())


def shingles(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_regular_words_do_not_share_a_hash():
    # A word of 1,024 letters and the one with its two letters swapped collide modulo 2**64 for any base.
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    a, b, again = shingle_sets([word, word.translate(str.maketrans("ab", "ba")), f"\n {word.upper()} "])
    assert a.tolist() == again.tolist() != b.tolist()


def test_near_duplicates_equal_all_pairs(docs):
    sets = [shingles(t) for t in documents()]
    least = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    assert rows_by_id(ngram_join.near_duplicates(docs)) == {i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(7, 7), (None, 3)]
    found = rows_by_id(components.connected_components(spark.createDataFrame(chain, "a long, b long"), "a", "b"))
    assert found == {i: (100,) for i in range(100, 161)} | {i: (5,) for i in range(5, 40)}


def test_suffix_array_equals_sorting():
    r = random.Random(5)
    for _ in range(2000):
        text = [r.randint(1, r.choice([1, 2, 3, 9])) for _ in range(r.randint(0, 40))] + [0]
        assert suffix_array.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("many", [4000, 3])
def test_earlier_strings_are_removed(docs, monkeypatch, many):
    monkeypatch.setattr(repeated_passages, "MANY", many)
    seen, expected = set(), {}
    for i, text in enumerate(documents()):
        data = (text or "").encode()
        gone = bytearray(len(data) + 1)
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = b"\1" * 100
            seen.add(data[s : s + 100])
        runs = sum(gone[k] and not gone[k - 1] for k in range(len(data)))
        expected[i] = (bytes(c for c, g in zip(data, gone) if not g), len(data), sum(gone), runs)
    found = {i: (bytes(r[0]), *r[1:]) for i, r in rows_by_id(repeated_passages.without_repeats(docs)).items()}
    assert found == expected


def test_copies_within_a_task_send_one_place():
    text = "".join(random.Random(5).choices("abcdefgh ", k=400)).encode()
    entries = []
    for doc in (7, 3, 3, 9):  # document 3 comes in two equal rows
        found = repeated_passages.neighbourhoods(text)
        found["doc"] = doc
        entries.append(found)
    first, later = repeated_passages.without_copies(np.concatenate(entries))
    assert set(first["doc"]) == {3} and len(first) == len(entries[0])
    assert sorted(later["doc"]) == [7] * len(first) + [9] * len(first)


def test_no_suffix_array_takes_all_surroundings_of_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MANY", 10)
    r = random.Random(4)
    passage, *around = ("".join(r.choices("abcdefgh ", k=150)) for _ in range(61))
    docs = spark.createDataFrame([(i, f"{t}{chr(33 + i)}{passage}{chr(33 + i)}{t[::-1]}") for i, t in enumerate(around)], "doc long, text string")
    open_ = repeated_passages.compared(docs).filter("anchor is not null")
    assert max(r["count"] for r in open_.groupBy("anchor").count().collect()) == 60
    assert max(r["count"] for r in open_.groupBy("anchor", "part").count().collect()) == 10
    left = rows_by_id(repeated_passages.without_repeats(docs.withColumnRenamed("doc", "doc_id")))
    assert [left[i][2] for i in range(60)] == [0] + [150] * 59


def test_encoder_equals_the_library_and_restores_texts(docs):
    ranks = byte_bpe.parse_ranks(byte_bpe.vocabulary_bytes())
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = [t or "" for t in documents()] + [" 's it's  x\x1c \x1f y　z  ", "\n \n x", "a" * 300, "\u0085 x"]
    small = byte_bpe.Encoder(ranks, words=50, states=100)  # forgets all the time
    for text in texts:
        ids = small.encode(text).tolist()
        assert ids == library.encode_ordinary(text) == byte_bpe.library_encoder(byte_bpe.vocabulary_bytes()).encode_ordinary(text)
        assert "".join(small.decode(ids, chunk=3)) == text
    for i, (_, _, decoded) in rows_by_id(byte_bpe.round_trip(docs)).items():
        assert decoded == hashlib.sha256((documents()[i] or "").encode()).hexdigest()


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 5, 5, 5, 1030, 4000]
    found = token_counts.length_histogram(spark.createDataFrame(list(enumerate(lengths)), "doc_id long, n_tokens long")).cache()
    for r in found.collect():
        longer = [n for n in lengths if n >= r.n_tokens]
        assert (r.docs_from, r.tokens_from) == (len(longer), sum(longer))
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.quantile == sum(n <= r.n_tokens for n in lengths) / len(lengths)
    for limit in (0, 4, 5, 1024, 9999):
        assert token_counts.truncated_total(found, limit).first()[0] == sum(min(n, limit) for n in lengths)


def test_mix_reaches_its_targets(spark):
    r = random.Random(7)
    rows = [(i, "w " * r.randint(0, 900), r.choice(["a", "b", "b", "b", "b", "c", None])) for i in range(400)]
    rows += [(1000 + i, "w " * 40, "rare") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = source_mixing.mix(docs).cache()
    assert found.count() == len(rows)
    sizes = {i: t.count("w") for i, t, _ in rows}
    targets, taken = {}, collections.Counter()
    for row in found.collect():
        assert row["size"] == sizes[row.doc_id] and row.taken <= 3 * row["size"]
        targets[row.source] = (row.target, row.source_size)
        taken[row.source] += row.taken
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(sizes.values()))
    weights = dict(zip(["a", "b", "c", "rare", None], [1, 2, 3, 1, 2]))
    free = {s: t / weights[s] for s, (t, size) in targets.items() if t < 3 * size - 1e-6}
    assert max(free.values()) == pytest.approx(min(free.values())) and "rare" not in free
    for source, (target, _) in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.02)
    assert found.exceptAll(source_mixing.mix(docs.repartition(7))).count() == 0


def test_shards_of_the_mix_add_up_to_what_it_takes(spark):
    docs = spark.createDataFrame([(i, "w " * 640, "ab"[i % 2]) for i in range(200)], "doc_id long, text string, source string")
    mixed, shards = source_mixing.mix_and_shards(docs)
    rows = shards.collect()
    assert len({r.shard for r in rows}) > 200 and {r.source for r in rows} == {"a", "b"}
    assert sum(r.times for r in rows) * source_mixing.BLOCK == sum(r.taken for r in mixed.collect())


def test_training_order_is_a_permutation_that_readers_can_seek(spark):
    for size in (1, 2, 3, 17, 1000):
        assert sorted(training_order.permuted(np.arange(size), size, 9).tolist()) == list(range(size))
    path = tempfile.mkdtemp(prefix="tillroll-order-")
    spark.createDataFrame(list(enumerate(documents())), "doc_id long, text string").write.parquet(f"{path}/docs")
    docs = spark.read.parquet(f"{path}/docs")
    where = training_order.materialise(docs, f"{path}/shards", length=16, per_shard=100).collect()
    assert sorted(r.slot for r in where) == list(range(len(where)))
    library, texts = byte_bpe.library_encoder(byte_bpe.vocabulary_bytes()), documents()
    files = {r.shard: None for r in where}
    for shard in files:
        (name,) = glob.glob(f"{path}/shards/shard={shard}/part-*")
        files[shard] = open(name, "rb")
    for r in where[::7]:
        ids = library.encode_ordinary(texts[r.doc_id])[r.first_token : r.first_token + 16]
        assert training_order.read_record(files[r.shard], r.slot, 16, 100).tolist() == ids and len(ids) == r.n_tokens
    for f in files.values():
        f.close()


def test_file_splits_do_not_follow_the_number_of_cores(spark, scratch_dir):
    spark.range(200_000).repartition(1).write.parquet(f"{scratch_dir}/ids")
    settings = {"spark.sql.files.openCostInBytes": "1000", "spark.sql.leafNodeDefaultParallelism": "6"}
    parts = []
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        with training_order.steady_splits(spark):
            for cores in ("6", "2"):
                spark.conf.set("spark.sql.leafNodeDefaultParallelism", cores)
                ids = spark.read.parquet(f"{scratch_dir}/ids").withColumn("part", F.spark_partition_id())
                parts.append(sorted(map(tuple, ids.groupBy("part").count().collect())))
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert parts[0] == parts[1]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_ids_take_the_bytes_they_need():
    assert [training_order.id_type(n).itemsize for n in (50_256, 2**16 - 1, 2**16, 200_000)] == [2, 2, 4, 4]


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    link, refresh = '<link rel="canonical" href="{}">', '<META http-equiv="refresh" content="0; url={}">'
    pages = [  # made-up pages
        (1, "http://a.net/x", link.format("http://Shop.com/de/1#top")),
        (2, "https://b.net/y?q=1", refresh.format("http://a.net/x")),
        (3, "http://c.net/z", link.format("http://example.org/es/1") + refresh.format("http://d.org/ok")),
        (4, "http://example.ORG/es/1", None),
        (5, "http://myexample.org/es/1", ""),
        (6, None, "x"), (7, "nonsense", link.format("/p")), (7, "nonsense", None), (8, "http://e.net", link.format("/home")),
    ]
    found = url_filter.judge(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(found) == len(pages)
    assert {r.page_id: tuple(r)[1:] for r in found} == {
        1: ("a.net", "/x", None, "block"), 2: ("b.net", "/y", None, "block"), 3: ("c.net", "/z", None, "allow"),
        4: ("example.org", "/es/1", "example.org/es/", "block"), 5: ("myexample.org", "/es/1", "org/", "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("e.net", "", None, "allow"),
    }


def test_all_links_of_a_page_count_and_relative_ones_start_from_it(spark):
    links = ["next.html", "?p=2", "../x", "../../../y/./z", "..", "/top", "//B.net/c", "https://d.net/e?f#g", "mailto:a@b"]
    html = "".join(f'<link rel="canonical" href="{link}">' for link in links)
    html += "".join(f'<meta http-equiv="refresh" content="0; url={link}">' for link in ("one", "two"))
    pages = [("http://a.net/m/n/o?q", html), ("http://h.net", '<link rel="canonical" href="i">'), ("nonsense", html[:40])]  # made-up pages
    found = url_filter.alias_links(spark.createDataFrame(pages, "url string, html string")).collect()
    paths = ["/m/n/next.html", "/m/n/o?p=2", "/m/x", "/y/z", "/m/", "/top", "/m/n/one", "/m/n/two"]
    expected = [("a.net/m/n/o?q", t) for t in ["a.net" + p for p in paths] + ["b.net/c", "d.net/e?f"]] + [("h.net", "h.net/i")]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_marginals_equal_all_labellings():
    r = np.random.default_rng(1)
    first, change = np.array([0, 4, 5, 8]), r.normal(size=(2, 2))
    scores = r.normal(size=8)
    good, expected = line_quality.marginals(scores, first, change)
    pairs = np.zeros((2, 2))
    for a, b in zip(first[:-1], first[1:]):
        labellings = [[k >> i & 1 for i in range(b - a)] for k in range(1 << (b - a))]
        weight = np.exp([scores[a:b] @ y + sum(change[p, q] for p, q in zip(y, y[1:])) for y in labellings])
        weight /= weight.sum()
        assert good[a:b] == pytest.approx(weight @ np.array(labellings))
        for w, y in zip(weight, labellings):
            for p, q in zip(y, y[1:]):
                pairs[p, q] += w
    assert expected == pytest.approx(pairs)


def test_fitting_takes_a_bounded_stretch_of_lines():
    for doc_id in range(50):
        part = line_quality.stretch(100, 900, doc_id, 250)
        assert part.stop - part.start == 250 and 100 <= part.start and part.stop <= 900
    assert line_quality.stretch(5, 9, 1, 250) == slice(5, 9)


def test_quality_on_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    found = line_quality.line_quality_job(spark, f"{data_dir}/sf0.01").join(labels, "doc_id").filter("held_out")
    right, n = found.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert right / n > 0.9
