"""Byte-pair encoding of whole texts through a trie of their distinct words, and decoding.

A pair of tokens is *stable* if encoding their joined text gives the same two tokens back, and
an encoding is right exactly if all its neighbours are stable. So the encoding of a string
is that of a shorter prefix plus one last token, and the last token of every prefix describes
all encodings. Distinct words form a trie; walking it depth-first finds the last token of each
node once, for all words that share that prefix.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freightlens.llm.blocks import release_memory

#: Words a Python worker remembers before it starts anew; a limit on memory, not on texts.
REMEMBERED_WORDS = 400_000
TEXTS_AT_ONCE = 256
#: White space beyond ASCII, which texts aren't split at before the tokenizer file's own rules apply.
OTHER_SPACE = re.compile(r"[^\S\x00-\x7F]")


class WordEncoder:
    """Encodes texts by a tokenizer file of the BPE kind whose words end in a suffix.

    Normalisation and splitting of a word follow the file. Both treat ASCII white space as a
    border, so texts are split there first and each distinct piece is handled once.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        tokenizer = Tokenizer.from_str(definition)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.suffix = model["end_of_word_suffix"] or ""
        self.pieces = {i: token for token, i in model["vocab"].items()}
        specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.pieces.update({i: content for content, i in specials.items()})
        self.specials = {content.encode(): i for content, i in specials.items()}
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special = re.compile(b"(" + b"|".join(map(re.escape, longest_first)) + b")") if specials else None
        self._learn_merges(model["vocab"], model["merges"])
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, tuple[int, ...]] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.checked: dict[int, bool] = {}

    def _learn_merges(self, vocabulary: dict[str, int], merges: list) -> None:
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in merges]
        self.rank = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.tokens = {token: i for token, i in vocabulary.items() if len(token.removesuffix(self.suffix)) == 1}
        # A token whose merge others pre-empt never comes out of an encoding, so it isn't listed.
        for rank, (a, b) in enumerate(pairs):
            left, right = self.tokens.get(a), self.tokens.get(b)
            if left is not None and right is not None and a + b not in self.tokens and self.stable(left, right, rank):
                self.tokens[a + b] = vocabulary[a + b]
                self.parts[vocabulary[a + b]] = (rank, left, right)
        #: Every ending of a token, with the token's id if it is a whole one.
        self.endings = {token[i:]: None for token in self.tokens for i in range(len(token.removesuffix(self.suffix)))}
        self.endings.update(self.tokens)

    def stable(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge across the border of two tokens comes up before they are whole.

        Merges are undone from the last to the first; ``before`` is the time up to which the
        parts now at the border stand side by side. Of equal merges the leftmost comes first.
        """
        while True:
            rank = self.rank.get((left, right))
            if rank is not None and rank < before:
                return False
            made_left, made_right = self.parts.get(left), self.parts.get(right)
            if made_left and (not made_right or made_left[0] > made_right[0]):
                before, left = made_left[0], made_left[2]
            elif made_right:
                before, right = made_right[0] + 1, made_right[1]
            else:
                return True

    def encode_words(self, words: Iterable[str]) -> None:
        """Encode distinct words (in the model's alphabet) in one depth-first walk of their trie.

        Sorted words are the trie's leaves in depth-first order. ``last`` holds the last token
        and its start for every prefix on the path from the root to the present word.
        """
        endings, suffix, checked, found = self.endings, self.suffix, self.checked, self.words
        last: list[tuple[int, int]] = [(-1, 0)]
        previous = ""
        for word in sorted(words):
            size = len(word)
            shared, most = 0, min(size, len(last)) - 1
            while shared < most and word[shared] == previous[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, size + 1):
                ending = suffix if end == size else ""
                start = end - 1
                while True:
                    token = endings[word[start:end] + ending]
                    if token is not None:
                        before = last[start][0]
                        if before < 0:
                            break
                        pair = before << 32 | token
                        fits = checked.get(pair)
                        if fits is None:
                            fits = checked[pair] = self.stable(before, token)
                        if fits:
                            break
                    start -= 1
                last.append((token, start))
            token, start = last.pop()
            ids = [token]
            while start:
                token, start = last[start]
                ids.append(token)
            found[word] = tuple(ids[::-1])
            previous = word

    def split_piece(self, piece: bytes) -> list[str]:
        return [word for word, _ in self.split(self.normalize(piece.decode()))]

    def split_pieces(self, pieces: list[bytes]) -> list[list[str]]:
        """The words of each piece of text, found in one call for all of them if possible."""
        text = self.normalize(" ".join(piece.decode() for piece in pieces))
        if text.count(" ") != len(pieces) - 1:  # other white space within a piece
            return [self.split_piece(piece) for piece in pieces]
        split: list[list[str]] = [[]]
        border = text.find(" ")
        for word, (start, _) in self.split(text):
            while 0 <= border < start:
                split.append([])
                border = text.find(" ", border + 1)
            split[-1].append(word)
        return split + [[] for _ in range(len(pieces) - len(split))]

    def learn(self, pieces: Iterable[bytes]) -> None:
        """Remember the tokens of pieces of text that stood between white space."""
        plain, mixed, split = [], [], {}
        for piece in pieces:
            if self.special and self.special.search(piece):
                mixed.append(piece)
            elif not piece.isascii() and OTHER_SPACE.search(piece.decode()):
                # Among others its spaces would pass for borders, or it would leave none.
                split[piece] = self.split_piece(piece)
            else:
                plain.append(piece)
        for i in range(0, len(plain), 512):
            split.update(zip(plain[i : i + 512], self.split_pieces(plain[i : i + 512]), strict=True))
        sections = {piece: [part for part in self.special.split(piece) if part] for piece in mixed}
        for part in {part for parts in sections.values() for part in parts} - self.specials.keys():
            split[part] = self.split_pieces([part])[0]
        self.encode_words({word for words in split.values() for word in words} - self.words.keys())
        for piece, words in split.items():
            found = [self.words[word] for word in words]
            self.known[piece] = found[0] if len(found) == 1 else tuple(chain.from_iterable(found))
        for piece, parts in sections.items():
            ids = ((self.specials[part],) if part in self.specials else self.known[part] for part in parts)
            self.known[piece] = tuple(chain.from_iterable(ids))

    def encode(self, texts: list[bytes]) -> list[list[int]]:
        split = [text.split() for text in texts]
        distinct = set().union(*split)
        new = distinct - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.forget()
            new = distinct
        self.learn(new)
        encoded = []
        for pieces in split:
            ids: list[int] = []
            for part in map(self.known.__getitem__, pieces):
                ids += part
            encoded.append(ids)
        return encoded

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens joined by spaces, as for any tokenizer file that names no decoder."""
        return " ".join(map(self.pieces.__getitem__, ids))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def encode_texts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every document, over its whole text.

    The tokens equal those of the tokenizers library for the file, without added special tokens;
    ``decoded`` is the text they decode to. A null text encodes like an empty one, to no tokens.
    Special tokens written out in a text become their own ids. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                ids = encoder.encode([text or b"" for text in part.column(1).cast(pa.binary()).to_pylist()])
                yield pa.record_batch(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(encoder.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"],
                )
        encoder.forget()  # Spark keeps this process for other work, which needs the memory
        release_memory()

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
