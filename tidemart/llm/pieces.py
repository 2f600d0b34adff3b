"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

All distinct words of a batch lie in one flat array of symbols. Each round finds, for
every word, the best-ranked pair of neighbours, merges its occurrences from the left in
all words at once, and drops finished words; it ends when no pair is left to merge.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tidemart.llm.text_batches import map_texts

SPACE = "▁"
NO_RANK = np.int64(2**40)
#: Words whose ids a Python worker remembers between batches.
REMEMBERED_WORDS = 100_000


class PieceModel:
    """Tables of one BPE model with byte fallback, an added leading space and no other normalisation."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        self.end_id = model.eos_id()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        self.piece_bytes = [b"" if special[i] else names[i].replace(SPACE, " ").encode() for i in range(size)]
        for value, i in enumerate(self.byte_ids.tolist()):
            self.piece_bytes[i] = bytes([value])

        ids = {names[i]: i for i in range(size) if not special[i]}
        self.size = size
        symbols = dict(ids)  # also letters that occur only inside longer pieces
        for name in ids:
            for letter in name:
                symbols.setdefault(letter, len(symbols) + size)
        self.letters = np.full(0x110000, -1, dtype=np.int32)
        for name, i in symbols.items():
            if len(name) == 1:
                self.letters[ord(name)] = i
        scores = np.array([model.get_score(i) for i in range(size)])
        levels, rank, shared = np.unique(-scores, return_inverse=True, return_counts=True)
        self.ties = shared[rank] > 1
        pairs = {}
        for name, i in ids.items():
            for cut in range(1, len(name)):
                left, right = symbols.get(name[:cut]), symbols.get(name[cut:])
                if left is not None and right is not None:
                    pairs[left << 20 | right] = i
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int32)
        self.rank = rank.astype(np.int64)
        # A line break is part of no piece, so words can also be cut there.
        breaks = "" if any("\n" in name for name in ids) else "\n"
        self.words = re.compile(f"{SPACE}+[^{SPACE}{breaks}]*|[^{SPACE}{breaks}]+" + (f"|{breaks}+" if breaks else ""))
        self.runs = sorted(len(name) for name in ids if not name.strip(SPACE))
        self.known: dict[str, bytes] = {}

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as the bytes of an int32 array."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        places = np.arange(len(points))  # of each symbol's first letter
        symbols = self.letters[points].copy()
        final = np.full(len(points), -2, dtype=np.int32)
        owner = np.repeat(np.arange(len(words)), lengths)
        target, rank = self._merges(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            counts = np.diff(np.append(starts, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, starts), counts)
            done = best == NO_RANK
            final[places[done]] = symbols[done]
            picks = np.flatnonzero((rank == best) & ~done)
            if not len(picks):
                return self._pack(final, points, lengths)
            # Of overlapping occurrences the left one merges; where different pieces share a rank, only a word's first pair.
            new_run = np.append(True, np.diff(picks) > 1)
            run_start = picks[np.maximum.accumulate(np.where(new_run, np.arange(len(picks)), 0))]
            first_of_word = np.append(True, owner[picks[1:]] != owner[picks[:-1]])
            picks = picks[np.where(self.ties[target[picks]], first_of_word, (picks - run_start) % 2 == 0)]
            symbols[picks] = target[picks]
            keep = ~done
            keep[picks + 1] = False
            moved = np.cumsum(keep)[picks] - 1
            symbols, owner, places, target, rank = (x[keep] for x in (symbols, owner, places, target, rank))
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            target[changed], rank[changed] = self._merges(symbols, owner, changed)
        return self._pack(final, points, lengths)

    def _merges(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the symbols at `at` become with their right neighbours, and its rank; NO_RANK where they can't merge."""
        after = np.minimum(at + 1, len(symbols) - 1)
        left, right = symbols[at], symbols[after]
        pair = (left.astype(np.int64) << 20) | right
        slot = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        fits = (self.keys[slot] == pair) & (owner[at] == owner[after]) & (after > at) & (left >= 0) & (right >= 0)
        target = self.merged[slot]
        return target, np.where(fits, self.rank[target], NO_RANK)

    def _pack(self, final: np.ndarray, points: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Drop merged-away places, spell letters without a piece as bytes, and cut by word."""
        owner = np.repeat(np.arange(len(lengths)), lengths)
        used = final != -2
        final, points, owner = final[used], points[used], owner[used]
        odd = np.flatnonzero((final < 0) | (final >= self.size))
        if len(odd):
            spelled = [chr(p).encode("utf-8", "replace") for p in points[odd].tolist()]
            times = np.ones(len(final), dtype=np.int64)
            times[odd] = [len(s) for s in spelled]
            place = np.repeat(np.isin(np.arange(len(final)), odd), times)
            final, owner = np.repeat(final, times), np.repeat(owner, times)
            final[place] = self.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        ends = np.cumsum(np.bincount(owner, minlength=len(lengths))) * 4
        data = final.astype(np.int32).tobytes()
        return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _short(self, word: str) -> tuple[int, str]:
        """Cut a very long run of spaces: from its left it always becomes pieces of the longest run there is."""
        longest = self.runs[-1]
        spaces = len(word) - len(word.lstrip(SPACE))
        cut = max(0, spaces // longest - 3)
        return cut, word[cut * longest :]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, with the end id last."""
        cut = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known = self.known
        new = list({w for words in cut for w in words if w not in known})
        if new:
            long_run = SPACE * (4 * self.runs[-1])
            short = [self._short(w) if w.startswith(long_run) else (0, w) for w in new]
            run_id = np.int32(next(i for i, b in enumerate(self.piece_bytes) if b == b" " * self.runs[-1])).tobytes()
            known.update((w, run_id * n + ids) for w, (n, _), ids in zip(new, short, self.merge([s for _, s in short])))
        end = np.int32(self.end_id).tobytes()
        return [np.frombuffer(b"".join([*map(known.__getitem__, words), end]), dtype=np.int32) for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text whose encoding `ids` is: pieces joined, without the leading space that encoding adds."""
        data = b"".join(map(self.piece_bytes.__getitem__, ids.tolist()))
        return (data[1:] if data[:1] == b" " else data).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(model_file: str) -> PieceModel:
    return PieceModel(model_file)


def model_path(model_file: str | None, name: str = "piece_bpe_32k.model") -> str:
    """`model_file`, or the named file in the folder that TOKENIZER_DIR gives on this machine."""
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_decode(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col, `ids` (array<int>, the end id last) and `decoded` (the text read back from the ids) of every row.

    Null and empty texts give the end id alone and an empty text. Rows may repeat or lack an id; each gives one row.
    Each task opens `model_file` itself, so it must lie on every machine; by default it is looked up in TOKENIZER_DIR.
    """

    def work(texts: list[str]) -> dict[str, object]:
        model = load(model_path(model_file))
        ids = model.encode(texts)
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        return {"ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))), "decoded": [model.decode(x) for x in ids]}

    return map_texts(docs, work, "ids array<int>, decoded string", id_col, text_col)
