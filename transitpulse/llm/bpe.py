"""Byte-pair encoding and decoding of whole texts as streaming transducers.

The vocabulary is a ``tokenizers`` JSON file: merges with an end-of-word mark
over the byte alphabet, words split by a pattern, and literal special tokens.
From the merge list follows how many symbols of unseen text can still change a
token. A word is encoded through a window of that size: tokens left of it are
final and are emitted, so working memory stays constant however long a word or
a text is. Decoding is a state machine over bytes that emits text as soon as a
character is complete.

Defined results: a null or empty text has no tokens and decodes to an empty
text; repeated rows are encoded alike; other columns are carried along where a
function returns documents. A stretch of text without any blank or line break is
normalised as a whole, so memory follows the longest such stretch.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitpulse.llm.batches import in_slices, map_texts
from transitpulse.session import table_path

SLICE = 1 << 16  # characters normalised and split at once
MEMO = 200_000  # words whose tokens a worker remembers, at most; of runs between blanks, a quarter as many
_BLANK = re.compile(r"[ \n]")
# Below this lead byte (characters up to U+04FF) Python's and the file's
# normalisation and character classes agree; other texts take the library's own.
_PLAIN_BELOW = 0xD4


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def sufficient_lookahead(merges: Sequence[tuple[str, str]], end: str = "</w>") -> int:
    """How many symbols before the end of the known text may still change.

    Unseen text can first change the token that ends where the known text
    ends. A merge ``(u, v)`` moves the changed part left by the length of
    ``u``, and only a later merge whose right side starts with ``u`` can move
    it on from there. The result is the longest such chain.
    """
    size = lambda token: len(token) - len(end) + 1 if token.endswith(end) and len(token) > len(end) else len(token)
    reach: dict[str, int] = {}
    for u, v in merges:
        before = max((reach.get(v[:i], 0) for i in range(1, len(v) + 1)), default=0)
        reach[u] = max(reach.get(u, 0), size(u) + before)
    return max(reach.values(), default=0) + 1


class _Memo(dict):
    """Remembers what ``make`` returned for short keys; starts afresh when full."""

    def __init__(self, make: Callable[[str], tuple[int, ...]], most: int):
        super().__init__()
        self._make, self._most = make, most

    def __missing__(self, key: str) -> tuple[int, ...]:
        found = self._make(key)
        if len(key) <= 64:
            if len(self) >= self._most:
                self.clear()
            self[key] = found
        return found


class Encoder:
    """Token ids of texts, under the vocabulary in a ``tokenizers`` JSON text."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        model = file["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.lookahead = sufficient_lookahead(merges, self.end)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._split = file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._pattern = regex.compile(self._split)
        self._vocabulary = vocabulary
        # Ids of two neighbours, as one number, to the merge's rank and the merged id, as one number.
        self._merges = {
            self.ids[u] << 32 | self.ids[v]: rank << 32 | self.ids[u + v] for rank, (u, v) in reversed([*enumerate(merges)])
        }
        self._symbols = [self.ids[c] for c in byte_alphabet()]
        self._last_symbols = [self.ids[c + self.end] for c in byte_alphabet()]
        end = len(self.end)
        self._sizes = {i: len(t) - end if end and t.endswith(self.end) else len(t) for t, i in self.ids.items()}
        self._words = _Memo(lambda word: tuple(self.stream(word.encode())), MEMO)
        self._runs = _Memo(self._encode_run, MEMO // 4)

    @cached_property
    def _library(self):
        from tokenizers import Regex, Tokenizer
        from tokenizers.pre_tokenizers import Split

        return Tokenizer.from_str(self._vocabulary).normalizer, Split(Regex(self._split), "removed", invert=True)

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply the lowest-ranked merge, leftmost first, until none applies."""
        found, none = self._merges.get, 1 << 64
        ranks = [found(u << 32 | v, none) for u, v in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            tokens[i] = best & 0xFFFFFFFF
            del tokens[i + 1], ranks[i]
            if i:
                ranks[i - 1] = found(tokens[i - 1] << 32 | tokens[i], none)
            if i < len(ranks):
                ranks[i] = found(tokens[i] << 32 | tokens[i + 1], none)
        return tokens

    def stream(self, word: Iterable[int]) -> Iterator[int]:
        """Tokens of one word's bytes, each emitted once no later byte can change it."""
        window: list[int] = []
        most = 3 * self.lookahead
        rest = iter(word)
        while more := [*islice(rest, most + 1 - len(window))]:
            window += more
            if len(window) > most:
                done, final = 0, len(window) - 1 - self.lookahead
                for token in self.merge([self._symbols[b] for b in window[:-1]]):
                    if done + self._sizes[token] > final:
                        break
                    done += self._sizes[token]
                    yield token
                del window[:done]
        if window:
            last = self._last_symbols[window.pop()]
            yield from self.merge([*map(self._symbols.__getitem__, window), last])

    def _encode_run(self, run: str) -> tuple[int, ...]:
        if run.isalpha():
            return self._words[run]
        if run[-1:] in (".", ",") and run[:-1].isalpha():
            return self._words[run[:-1]] + self._words[run[-1]]
        return tuple(chain.from_iterable(map(self._words.__getitem__, self._pattern.findall(run))))

    def _encode_plain(self, text: str) -> Iterable[tuple[int, ...]]:
        data = text.encode()
        if np.frombuffer(data, np.uint8).max() < _PLAIN_BELOW:
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            return map(self._runs.__getitem__, text.replace("\n", " ").split(" "))
        normalizer, split = self._library
        return (self._words[piece] for piece, _ in split.pre_tokenize_str(normalizer.normalize_str(text)))

    def encode(self, text: str) -> Iterator[list[int]]:
        """Token ids, slice by slice. Slices end before a blank, where no word and no character goes on."""
        start = 0
        while start < len(text):
            cut = _BLANK.search(text, start + SLICE) if len(text) - start > SLICE else None
            part = text[start : cut.start() if cut else len(text)]
            start += len(part)
            for piece in self._special.split(part) if self._special else [part]:
                if piece in self.special:
                    yield [self.special[piece]]
                elif piece:
                    yield list(chain.from_iterable(self._encode_plain(piece)))


class Decoder:
    """Text of token ids, fed in parts of any size.

    ``joined`` gives the vocabulary's own tokens with a blank between them.
    Otherwise tokens become the bytes they stand for, and the end-of-word mark
    becomes a blank. The state is whether anything was emitted and the bytes of
    a character that is not complete yet.
    """

    def __init__(self, encoder: Encoder, joined: bool = False):
        tokens = {i: t for t, i in [*encoder.ids.items(), *encoder.special.items()]}
        if joined:
            table = {i: b" " + t.encode() for i, t in tokens.items()}
        else:
            special, end = set(encoder.special.values()), encoder.end
            back = str.maketrans({c: chr(b) for b, c in enumerate(byte_alphabet())})
            plain = lambda t: (t.removesuffix(end).translate(back) + " " * t.endswith(end)).encode("latin-1")
            table = {i: (t + " ").encode() if i in special else plain(t) for i, t in tokens.items()}
        self._bytes = [table.get(i, b"") for i in range(max(table) + 1)]
        self._joined = joined
        self.reset()

    def reset(self) -> None:
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self._started = not self._joined

    def feed(self, ids: Sequence[int], final: bool = False) -> str:
        data = b"".join(map(self._bytes.__getitem__, ids))
        if data and not self._started:
            data, self._started = data[1:], True
        return self._utf8.decode(data, final)


@lru_cache(maxsize=1)
def _coders(vocabulary: str, joined: bool) -> tuple[Encoder, Decoder, list[str]]:
    """One pair per worker process, so that its tasks share the remembered words."""
    encoder = Encoder(vocabulary)
    last = max([*encoder.ids.values(), *encoder.special.values()])
    return encoder, Decoder(encoder, joined), [f" {i}" for i in range(last + 1)]


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text. It is read where the job starts and sent to the tasks, a few MB at most."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def digest_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids (decimal, blank between) and of the decoded text of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder, decimal = _coders(shared.value, True)
        for batch in in_slices(batches):
            counts, ids_digests, text_digests = [], [], []
            for text in batch["text"]:
                n, of_ids, of_text = 0, hashlib.sha256(), hashlib.sha256()
                decoder.reset()
                for ids in encoder.encode(text.as_py()):
                    of_ids.update("".join(map(decimal.__getitem__, ids)).encode()[not n :])
                    of_text.update(decoder.feed(ids).encode())
                    n += len(ids)
                of_text.update(decoder.feed([], True).encode())
                counts.append(n)
                ids_digests.append(of_ids.hexdigest())
                text_digests.append(of_text.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return map_texts(rows, run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Every document with ``n_tokens``, its ``token_ids`` and the plain text that they decode to instead of ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    made = T.StructType.fromDDL("n_tokens long, token_ids array<int>, decoded string")
    carried = [c for c in docs.columns if c not in ("text", *made.names)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder, _ = _coders(shared.value, False)
        for batch in in_slices(batches):
            found, decoded = [], []
            for text in batch["text"]:
                decoder.reset()
                parts = list(encoder.encode(text.as_py()))
                found.append(np.fromiter(chain.from_iterable(parts), dtype=np.int32))
                decoded.append("".join([*map(decoder.feed, parts), decoder.feed([], True)]))
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int32), *found])
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            columns = [pa.array(np.diff(offsets).astype(np.int64)), ids, pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in carried], *columns], [*carried, *made.names])

    rows = docs.select(*carried, F.coalesce("text", F.lit("")).alias("text"))
    return map_texts(rows, run, T.StructType([*[docs.schema[c] for c in carried], *made.fields]))


def document_tokens(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token digests of every document. The vocabulary defaults to the word-level file in ``$TOKENIZER_DIR``."""
    path = vocabulary_path or default_vocabulary()
    return digest_tokens(spark.read.parquet(table_path(base_dir, "documents")), read_vocabulary(path))


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that ``$TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
