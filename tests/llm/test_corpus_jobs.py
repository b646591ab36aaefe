"""Corpus jobs against plain versions of their definitions. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freightlens.llm import blocks, quality_rules, queries
from freightlens.llm.chunk_dedup import chunk_ends, deduplicate_chunks, gear_hashes
from freightlens.llm.components import connected_components
from freightlens.llm.decontamination import best_overlap, find_leaks
from freightlens.llm.graded_quality import grade_texts
from freightlens.llm.near_duplicates import near_duplicates
from freightlens.llm.quality_rules import judge_quality, rejection_is_rare
from freightlens.llm.repeated_substrings import remove_repeats, sort_suffixes
from freightlens.llm.token_counts import count_tokens
from freightlens.llm.toxicity import score_toxicity
from freightlens.llm.url_filter import judge_urls
from freightlens.llm.word_bpe import encode_texts

DOCUMENTS = "doc_id long, text string, lang string, key string, rest string, spans int"
WHITE = " \t\n\v\f\r"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 300)
    words = base.split()
    near = " ".join([*words[:150], "changed", *words[151:]])
    passage = prose(2, 60)
    return {
        1: base, 2: base, 3: near, 4: None, 5: "", 6: " \n\t ", 7: "one", 8: "One", 9: "two words", 10: prose(3, 5000),
        11: prose(4, 80) + " " + passage + " " + prose(5, 80), 12: passage + "é" + prose(6, 90), 13: "ab" * 400,
        14: "naïve <|endoftext|> IT'S 1234 🙂 x", 15: base.upper(),
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, None if i % 5 == 0 else "en", "k", None, 1) for i, text in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_near_duplicates_equal_brute_force(spark, documents, texts):
    def shingles(text):
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(text) for i, text in texts.items()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates(documents, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets
    }
    assert near_duplicates(empty(spark)).count() == 0


def test_components_of_a_long_chain(spark):
    order = random.Random(5).sample(range(60), 60)
    links = [(a, b) for a, b in zip(order, order[1:])] + [(100, 101), (7, 7), (None, 3)]
    found = {r.id: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 60)}, 101: 100}


def test_repeats_are_removed_byte_by_byte(spark, documents, texts):
    data = {i: (text or "").encode() for i, text in texts.items()}
    windows = Counter(text[i : i + 200] for text in data.values() for i in range(len(text) - 199))
    expected = {}
    for i, text in data.items():
        covered = {p for s in range(len(text) - 199) if windows[text[s : s + 200]] > 1 for p in range(s, s + 200)}
        kept = bytes(b for p, b in enumerate(text) if p not in covered)
        expected[i] = (len(text), len(covered), len([p for p in covered if p - 1 not in covered]), kept)
    found = remove_repeats(documents, carry=["key", "rest"]).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert expected[13][1] == 800 and expected[11][1] > 200
    assert remove_repeats(empty(spark)).count() == 0


def test_suffixes_are_sorted():
    rng = random.Random(3)
    for size in (1, 2, 50):
        suffixes = [b"a" * 32 + bytes(rng.choices(b"ab", k=rng.randint(0, 40))) for _ in range(size)]
        assert [suffixes[i] for i in sort_suffixes(suffixes)] == sorted(suffixes)


def test_tokens_equal_those_of_the_library(spark, documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    library = Tokenizer.from_file(path)
    for row in encode_texts(documents, path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_white_space_beyond_ascii_leaves_neighbours_their_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    library = Tokenizer.from_file(path)
    spaces = "\u0085\u00a0\u1680\u2003\u2028\u202f\u3000"
    texts = [f"ship {space} port crane 10{space}km {space}<|endoftext|>{space}x{space} quay{i}" for i, space in enumerate(spaces)]
    rows = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), path).collect()
    alone = [encode_texts(spark.createDataFrame([(0, text)], "doc_id long, text string"), path).first() for text in texts[:2]]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [row.ids for row in sorted(rows)] == expected
    assert [row.ids for row in alone] == expected[:2]


def test_chunks_follow_content(spark):
    data = np.frombuffer(prose(9, 200).encode(), np.uint8)
    hashes, rolled = [], 0
    gear = (blocks.BYTE_VALUES >> np.uint64(32)).tolist()
    for byte in data.tolist():
        rolled = (rolled * 2 + gear[byte]) % (1 << 32)
        hashes.append(rolled)
    assert gear_hashes(data).tolist() == hashes
    piece = blocks.Piece(0, data, np.array([0, len(data)]))
    ends = chunk_ends(piece)[0]
    assert ends[-1] == len(data) and all(0 < b - a <= 256 for a, b in zip([0, *ends], ends))
    shared = prose(10, 100)
    rows = [(1, shared), (2, "inserted words first " + shared), (3, prose(11, 100)), (4, None), (None, shared)]
    found = {r.doc_id: r for r in deduplicate_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {1, 2, 3, 4}
    assert found[1].n_removed == found[3].n_removed == found[4].n_bytes == 0
    assert found[2].n_removed > 0.7 * len(shared)


def test_leaks_are_found_despite_replaced_words(spark):
    item = prose(20, 30).split()
    changed = [*item[:10], "other", *item[11:21], "words", *item[22:]]
    rows = [
        (1, prose(21, 40) + " " + " ".join(item) + " end"), (2, " ".join(changed).upper()), (3, prose(22, 90)), (4, None),
        (5, " ".join(item[:8])),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal) for r in find_leaks(documents, benchmark).collect()}
    assert found == {(1, 7): (40, 30, 30), (2, 7): (0, 30, 28)}


def test_leaks_of_short_items_are_found_with_a_fifth_of_the_words_replaced(spark):
    cases = {1: (20, (3, 7, 11)), 2: (19, (4, 9, 14)), 3: (20, (5, 6, 12, 13)), 4: (15, (3, 7, 11)), 5: (15, (2, 5, 8, 11))}
    documents, items = [], []
    for i, (size, replaced) in cases.items():
        words = prose(30 + i, size).split()
        items.append((i, " ".join(words)))
        documents.append((i, " ".join("other" if at in replaced else word for at, word in enumerate(words))))
    found = find_leaks(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    rows = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal) for r in found.collect()}
    assert rows == {(1, 1): (0, 20, 17), (2, 2): (0, 19, 16), (3, 3): (0, 20, 16), (4, 4): (0, 15, 12)}


def test_best_overlap_equals_brute_force():
    rng = np.random.default_rng(1)
    for size in [*range(1, 25)] * 20:
        equal = rng.random(size) < 0.7
        runs = [(int(equal[a:b].sum()), a - b) for a in range(size) for b in range(a + 1, size + 1)]
        most = max([run for run in runs if run[0] * 100 >= -run[1] * 80 and run[0]], default=(0, 0))
        start, length, count = best_overlap(equal, 80)
        assert (count, -length) == most
        assert equal[start : start + length].sum() == count


def test_tokens_are_counted_across_shards(spark, scratch_dir):
    lengths = [5, 0, 11, 3, 0, 7, 2]
    tokens = np.array([x for n in lengths for x in [*range(1, n + 1), 99]][:-1], "<u2")
    for i, part in enumerate(np.split(tokens, [3, 4, 12, 12])):
        os.makedirs(f"{scratch_dir}/s0", exist_ok=True)
        with open(f"{scratch_dir}/s0/{i:03d}", "wb") as file:
            file.write(part.tobytes())
    found = count_tokens(spark, scratch_dir, 99).orderBy("ordinal").collect()
    assert [r.n_tokens for r in found] == lengths
    assert [r.ordinal for r in found] == list(range(7))
    assert [r.ended for r in found] == [True] * 6 + [False]


def test_large_token_files_are_read_in_ranges(spark, scratch_dir):
    rng = np.random.default_rng(3)
    tokens = np.where(rng.random(5000) < 0.02, 99, 1).astype("<u2")
    tokens[-1] = 1
    os.makedirs(f"{scratch_dir}/a b%20c")
    for i, part in enumerate(np.split(tokens, [4000, 4000])):
        part.tofile(f"{scratch_dir}/a b%20c/{i}")
    # A file beyond the size that fits a row; all but its ends is a hole.
    os.makedirs(f"{scratch_dir}/large")
    with open(f"{scratch_dir}/large/0", "wb") as file:
        file.write(np.array([5, 99], "<u2").tobytes())
        file.seek((2 << 30) + 10)
        file.write(np.array([99, 7], "<u2").tobytes())
    found = count_tokens(spark, scratch_dir, 99).where("stream = 'large'").orderBy("ordinal").collect()
    assert [(r.n_tokens, r.ended) for r in found] == [(1, True), ((1 << 30) + 3, True), (1, False)]
    os.truncate(f"{scratch_dir}/large/0", 4)
    found = count_tokens(spark, scratch_dir, 99, range_bytes=101).where("stream != 'large'").orderBy("ordinal").collect()
    ends = [-1, *np.flatnonzero(tokens == 99), 5000]
    assert [r.n_tokens for r in found] == [b - a - 1 for a, b in zip(ends, ends[1:])]
    assert [r.ordinal for r in found] == list(range(len(ends) - 1))


def labelled(spark, mark, count=1200):
    """Made-up documents of which every fourth is bad and carries ``mark``."""
    rows = [(i, prose(1000 + i, 60) + (f" {mark} " * 20 if i % 4 == 0 else "")) for i in range(count)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    return documents, documents.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("bad"))


def test_quality_rules_keep_good_text(spark, documents):
    corpus, bad = labelled(spark, "## $$ %% &&")
    labels = bad.select("doc_id", (1 - F.col("bad")).alias("quality"))
    rows = judge_quality(corpus.withColumn("lang", F.lit("en")), labels).collect()
    assert all(r.kept == (r.doc_id % 4 != 0) for r in rows)
    odd = {r.doc_id: r for r in judge_quality(documents, labels.limit(0)).collect()}
    assert (odd[4].n_words, odd[4].base_failed, odd[1].kept, odd[13].kept) == (0, True, True, False)
    assert rejection_is_rare(0, 460, 0.01, 0.01) and not rejection_is_rare(0, 450, 0.01, 0.01)


def test_classifiers_on_unseen_documents(spark, documents):
    corpus, bad = labelled(spark, "nasty")
    labels = bad.withColumnRenamed("bad", "toxic")
    scored = score_toxicity(corpus, labels, F.col("doc_id") % 3 != 0).where("doc_id % 3 = 0").collect()
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in scored]) > 0.98
    assert {r.score for r in score_toxicity(documents, labels.limit(0)).collect()} == {0.0}
    grades = bad.select("doc_id", F.when(F.col("bad") == 1, 0).when(F.col("doc_id") % 4 == 1, 1).otherwise(2).alias("grade"))
    graded = grade_texts(corpus, grades.where("doc_id % 3 <> 0")).where("doc_id % 3 = 0").collect()
    assert np.mean([r.kept == (r.doc_id % 4 != 0) for r in graded]) > 0.98
    assert grade_texts(documents, grades.limit(0)).where("kept").count() == documents.count()


def test_classifiers_without_any_telling_word(spark, documents):
    """Too few labels to tell groups apart, and labels without documents."""
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(1, 9)], "doc_id long, toxic int, grade int")
    for table in (documents, documents.limit(0)):
        scored = score_toxicity(table, labels).collect()
        graded = grade_texts(table, labels.select("doc_id", "grade")).collect()
        assert len(scored) == len(graded) == table.count()
        assert all(0 <= r.score <= 1 for r in scored) and all(0 <= r.tail_probability <= 1 for r in graded)


def test_urls_are_judged_by_rule_then_by_links(spark):
    urls = {
        1: "https://Good.com/a?x=1", 2: "http://www.bad.net/es/1#top", 3: "http://friend.org", 4: "ftp://shady.org/en/",
        5: None, 6: "no address", 7: "http://notbad.net.org/es/", 8: "http://bad.net/es",
    }
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    links = spark.createDataFrame([(1, "http://friend.org/x"), (4, "http://www.bad.net/es/")], "page_id long, url string")
    rows = {r.page_id: r for r in judge_urls(pages, links, (("com/", "allow"), ("bad.net/es/", "block"))).collect()}
    assert {i: (r.host, r.path, r.rule, r.verdict) for i, r in rows.items()} == {
        1: ("good.com", "/a", "com/", "allow"), 2: ("www.bad.net", "/es/1", "bad.net/es/", "block"),
        3: ("friend.org", "", None, "allow"), 4: ("shady.org", "/en/", None, "block"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("notbad.net.org", "/es/", None, "allow"), 8: ("bad.net", "/es", None, "allow"),
    }


def test_digests_of_a_small_folder(spark, small_dir):
    rows = queries.encode_words(spark, small_dir).where("n_tokens = 0").collect()
    assert all(r.ids_sha256 == r.decoded_sha256 == hashlib.sha256(b"").hexdigest() for r in rows)


def test_large_batches_are_counted_in_little_memory():
    """Executors keep their Python processes, so what one step takes is missing in the next."""
    texts = [" ".join(map(str, range(i, i + 1000))) for i in range(100_000, 101_200)]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts), pa.array(texts)], ["doc_id", "stratum", "text"])
    tracemalloc.start()
    counted = sum(found.num_rows for found in quality_rules._count([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == len(texts)
    assert peak < 60e6
