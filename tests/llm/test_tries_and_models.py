"""Conversation trie, suffix tree model and tokenizer alignment against plain versions.

All conversations and texts are made up for the tests.
"""

import hashlib
import math
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freightlens.llm import queries, suffix_tree_model
from freightlens.llm.conversation_trie import add_up, build_trie
from freightlens.llm.suffix_tree_model import score_texts
from freightlens.llm.token_alignment import Aligner, align_tokenizers, byte_alphabet

WORD = re.compile(r"[^ \t-\r]+")


def plain_trie(rows):
    """Every node of the trie, from its definition."""
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [x[2:] for x in sorted(found)] for c, found in turns.items()}
    shared = {c: zlib.crc32(str(c).encode()) % 4 for c in own}
    rebuilt = {c: own.get(c - c % 20, [])[: shared[c]] + own[c][shared[c] :] for c in own}
    members = defaultdict(list)
    for c in sorted(rebuilt):
        for depth in range(len(rebuilt[c]) + 1):
            members[tuple(rebuilt[c][:depth])].append(c)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, found in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(found) - 1) * len(WORD.findall(path[-1][1])) if path else 0
    return sorted(
        (found[0], len(path), members[path[:-1]][0] if path else -1, len(found), children[path], leaves[path], saved[path],
         hashlib.sha256(",".join(str(c) for c in found if len(rebuilt[c]) == len(path)).encode()).hexdigest())
        for path, found in members.items()
    )


@pytest.mark.parametrize("task_weight", [60, 20_000])
def test_trie_equals_its_definition(spark, task_weight):
    rng = random.Random(7)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["a b", "c", "", None]), 1) for c in range(45) for t in range(rng.randint(1, 7))]
    rows += [(c, t, "user", "same words here", 1) for c in range(60, 75) for t in range(4)]
    rows += [(90, t, "user", f"turn {t}", 1) for t in range(9000, 9040)] + [(90, t, "user", "x", 1) for t in (None, 3, 3)]
    rows += [(None, 0, "user", "x", 1)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int").repartition(3)
    donor, shared = F.col("conv_id") - F.col("conv_id") % 20, (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4).cast("int")
    found = build_trie(table, donor, shared, task_weight).fillna(-1).collect()
    assert sorted(map(tuple, found)) == plain_trie(rows)
    if task_weight == 60:
        assert build_trie(table.limit(0), donor, shared).count() == 0


def test_subtree_totals_of_random_trees():
    rng = random.Random(2)
    for size in [1, 2, 3, 50, 400] * 3:
        parents = [-1] + [rng.randrange(max(0, i - rng.choice([1, 5, 1000])), i) for i in range(1, size)]
        value, total, weight = [rng.randrange(9) for _ in parents], [0] * size, [0] * size
        for node in range(size):
            at = node
            while at >= 0:
                total[at] += value[node]
                weight[at] += 1
                at = parents[at]
        assert add_up(parents, weight, [value]) == [total]


def plain_scores(texts, train, longest, divergence):
    """Suffix tree scores with dictionaries, for grams that occur three times or more."""
    split = {i: [*WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or "")), None] for i, text in texts.items()}
    grams = [Counter(tuple(split[i][at : at + k]) for i in train for at in range(len(split[i]) - k + 1)) for k in range(1, longest + 2)]
    words, total = grams[0], sum(grams[0].values())
    unit = total + len(words) + 1
    states = {}

    def chance(history, word):
        for k in range(min(longest, len(history)), 0, -1):
            state = history[-k:]
            if state in states:
                listed, left = states[state]
                return listed[word] if word in listed else left * chance(state[1:], word)
        return (words[(word,)] + 1) / unit

    for k in range(1, longest + 1):
        after, new = defaultdict(dict), {}
        for gram, n in grams[k].items():
            if n >= 3:
                after[gram[:-1]][gram[-1]] = n
        for state, listed in after.items():
            seen = grams[k - 1][state]
            left = (seen - sum(listed.values()) + 1) / (seen + 1)
            backed = {word: chance(state[1:], word) for word in listed}
            own = {word: n / (seen + 1) + left * backed[word] for word, n in listed.items()}
            gain = sum(n * math.log(own[word] / backed[word]) for word, n in listed.items())
            if gain + (seen - sum(listed.values())) * math.log(left) > divergence * (len(listed) + 1):
                new[state] = own, left
        states.update(new)
    return {
        i: (len(t), sum(words[(w,)] > 0 for w in t), total, sum(math.log10((words[(w,)] + 1) / unit) for w in t),
            sum(math.log10(chance(tuple(t[max(0, at - longest) : at]), w)) for at, w in enumerate(t)))
        for i, t in split.items()
    }, len(states)


@pytest.mark.parametrize("share", [1 / 5_000_000, 1.0])
def test_suffix_tree_scores_equal_a_plain_version(spark, share):
    """Grams under any share of the tokens count all the same."""
    rng = random.Random(4)
    phrases = ["the ship leaves port", "the crane lifts cargo", "a ship leaves late", "port of call", "THE end"]
    texts = {i: " ".join(rng.choices([*phrases, f"rare{i % 40}", "É"], k=rng.randint(1, 12))) for i in range(150)}
    texts |= {150: None, 151: "", 152: "unseen " * 50, 153: " \n"}
    rows = [(i, text, "x", 1) for i, text in texts.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, word string, n int").repartition(3)
    expected, states = plain_scores(texts, [i for i in texts if i % 7 != 2 and i < 152], 3, 3.0)
    assert states > 10
    found = score_texts(table, (F.col("doc_id") % 7 != 2) & (F.col("doc_id") < 152), longest=3, share=share).collect()
    assert {r.doc_id: tuple(r[1:4]) for r in found} == {i: x[:3] for i, x in expected.items()}
    for row in found:
        assert tuple(row[4:]) == pytest.approx(expected[row.doc_id][3:], abs=1e-6)
    held_out = [r for r in found if r.doc_id % 7 == 2]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)
    assert {r.score for r in score_texts(table, F.lit(False)).collect()} == {0.0}
    assert score_texts(table.limit(0)).count() == 0


def test_words_of_large_batches_are_counted_in_little_memory():
    texts = [" ".join(map(str, range(i, i + 1000))) for i in range(100_000, 101_200)]
    tracemalloc.start()
    counted = sum(sum(found["n"].to_pylist()) for found in suffix_tree_model._count_words([pa.record_batch([pa.array(texts)], ["text"])]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 1001 * len(texts)
    assert peak < 60e6


@pytest.mark.parametrize("most_known", [1, 50, 1 << 20])
def test_alignment_equals_brute_force(spark, most_known):
    files = [queries.tokenizer_file(name) for name in (queries.BYTE_TOKENIZER, queries.PIECE_MODEL)]
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    letters = byte_alphabet()

    def tokens(text):
        """Ids and end offsets on both sides, or none."""
        sides = []
        for ids, decode in (
            (first.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in first.id_to_token(i))),
            (second.encode(text), lambda i: bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i)
             else second.id_to_piece(i).replace("▁", " ").encode()),
        ):
            data = [decode(i) for i in ids]
            if not text or b"".join(data) != (" " + text).encode():
                return None
            sides.append(list(zip(ids, np.cumsum([len(x) for x in data]).tolist())))
        return sides

    rng = random.Random(1)
    pieces = [" ", "  ", "\n", " \t", "a", "the", " ship", "é", "漢", "🙂", "𝔘㐀", "12", "'s", "--", "<|endoftext|>", "<s>", " ", "\x1c", "́"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(300)]
    texts += [None, "", " ", "a▁b", "=-" * 3000 + " y", "the ship", "the ship"]
    links, rows = {}, {}
    for i, text in enumerate(texts):
        sides, groups, links[i] = tokens(text or ""), [], Counter()
        low = 0
        for high in sorted({end for _, end in sides[0]} & {end for _, end in sides[1]}) if sides else ():
            a, b = ([token for token, end in side if low < end <= high] for side in sides)
            groups.append(",".join(map(str, a)) + "|" + ",".join(map(str, b)))
            links[i].update((x, y) for x in a for y in b)
            low = high
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows[i] = (*(len(side) for side in sides or ((), ())), len(groups), sum(links[i].values()), digest)
    docs, most = Counter(pair for found in links.values() for pair in found), Counter()
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    expected = {
        i: (*rows[i][:4], sum(n for pair, n in links[i].items() if docs[pair] == most[pair[0]]),
            sum(n * docs[pair] for pair, n in links[i].items()), rows[i][4])
        for i in rows
    }
    table = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    found = align_tokenizers(table, *files, most_known=most_known).collect()
    assert {r.doc_id: tuple(r[1:]) for r in found} == expected
    assert sum(r.n_a == 0 for r in found) < 30
    if most_known == 1:
        assert align_tokenizers(table.limit(0), *files).count() == 0


def test_alignment_starts_no_work_in_other_threads():
    """Tasks already use every core, so threads of their own would only take time from each other."""
    definition, model = (Path(queries.tokenizer_file(name)).read_bytes() for name in (queries.BYTE_TOKENIZER, queries.PIECE_MODEL))
    aligner = Aligner(definition.decode(), model)
    texts = [" ".join(f"crate{i}" for i in range(low, low + 1000)) for low in range(0, 40_000, 1000)]
    everywhere, here = time.process_time(), time.thread_time()
    aligner.describe(texts)
    here = time.thread_time() - here
    assert time.process_time() - everywhere < 1.1 * here + 0.02
