"""Token counts of texts under a public byte-pair vocabulary."""

from __future__ import annotations

import json
import os
from functools import cache

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hostpulse.llm.common import documents, map_texts

WORD_END = "</w>"
# Beyond these letters, Unicode normalisation and lower-casing are left to the tokenizer.
OTHER_LETTERS = regex.compile(r"[^\x00-ſ]")
# Counts that a Python worker remembers.
REMEMBERED = 400_000


def _byte_of_letter() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Every string that the tokenizer is proved to encode as a single token ending a word, by encoding the vocabulary with it."""
    letters = _byte_of_letter()
    spelled = {}
    for token, number in tokenizer.get_vocab().items():
        letters_only = token.removesuffix(WORD_END)
        if letters_only != token and letters_only and all(c in letters for c in letters_only):
            try:
                spelled[bytes(letters[c] for c in letters_only).decode()] = number
            except UnicodeDecodeError:
                continue
    strings = list(spelled)
    found = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, found) if e.ids == [spelled[s]])


class TokenCounter:
    """Counts tokens like ``tokenizer``, which has to ignore white space and split words by a pattern.

    A text is cut at ASCII white space, which no token crosses, and each
    distinct piece is counted once: pre-tokens that are whole tokens count 1
    without encoding, and only the others go through the merges. Pieces with
    special tokens or unusual letters are encoded as they are.
    """

    def __init__(self, definition: str, single: frozenset[str]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.single = single
        stated = json.loads(definition)
        self.words = regex.compile(stated["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = [t["content"] for t in stated["added_tokens"]]
        self.known: dict[bytes, int] = {}

    def _learn(self, pieces: set[bytes]) -> None:
        """Remember the counts of ``pieces``."""
        rest, owners = [], []
        for piece in pieces:
            text = piece.decode()
            count = 0
            if OTHER_LETTERS.search(text) or any(s in text for s in self.special):
                words = [text]
            else:
                found = self.words.findall(text.lower())
                words = [w for w in found if w not in self.single]
                count = len(found) - len(words)
            self.known[piece] = count
            rest += words
            owners += [piece] * len(words)
        for piece, encoded in zip(owners, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[piece] += len(encoded.ids)

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        split = [t.encode().split() for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*split) - self.known.keys()
        if new:
            self._learn(new)
        return [sum(map(self.known.__getitem__, s)) for s in split]


@cache
def _counter(definition: str, single: frozenset[str]) -> TokenCounter:
    """One counter per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCounter(definition, single)


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens)`` for every row of ``docs``, without tokens added around the text.

    ``vocabulary`` is the path of a tokenizer's JSON file with word ends, read
    once here and sent to the workers. Null texts count as empty and have no
    tokens; special strings inside a text count as the tokenizer has them.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    single = whole_tokens(Tokenizer.from_str(definition))
    shared = docs.sparkSession.sparkContext.broadcast((definition, single))
    return map_texts(docs, id_col, text_col, lambda texts: [_counter(*shared.value).count(texts)], "n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048; the vocabulary lies in TOKENIZER_DIR by default."""
    docs = documents(spark, data_dir)
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    sized = sized.select(F.struct("doc_id", "n_bytes").alias("id"), "text")
    counted = count_tokens(sized, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "id")
    return counted.select("id.doc_id", "id.n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))
