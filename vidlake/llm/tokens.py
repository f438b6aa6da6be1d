"""Token ids of whole texts, with each distinct word encoded once."""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
from collections.abc import Callable
from unicodedata import is_normalized

import numpy as np
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

KEPT_WORDS = 1 << 19
WORDS_AT_ONCE = 256


def _few_threads() -> None:
    """Let a worker encode on two threads unless told otherwise; each thread holds memory of its own."""
    os.environ.setdefault("RAYON_NUM_THREADS", "2")


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def _by_word(ids: list[int], starts: np.ndarray, words: int) -> list[bytes] | None:
    """The ids of words encoded as one text, apart; None unless as many words start there."""
    at = np.flatnonzero(starts)
    if len(at) != words or (words and at[0] != 0):
        return None
    data, ends = id_bytes(ids), [*(4 * at).tolist(), 4 * len(ids)]
    return [data[a:b] for a, b in zip(ends[:-1], ends[1:])]


class WordIds:
    """The ids of words seen so far, as bytes.

    Beyond ``KEPT_WORDS`` only those that come up again are kept.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]) -> None:
        self._encode, self.known = encode, {}

    def texts(self, texts: list[list[str]]) -> list[bytes]:
        """The joined ids of each text, given as its words."""
        here = set().union(*texts)
        if len(self.known) > KEPT_WORDS:
            self.known = {w: self.known[w] for w in here.intersection(self.known)}
        new = list(here.difference(self.known))
        self.known.update(zip(new, self._encode(new)))
        return [b"".join(map(self.known.__getitem__, words)) for words in texts]


class SpacedWords(WordIds):
    """Encoder for a tokenizer (its JSON) that drops white space between words.

    Texts are split at blanks and line ends. Marks behind a word are encoded
    apart from its letters, as such tokenizers do, and whole texts in lower case
    where the tokenizer lowers them, so fewer words are new. Words of letters
    are encoded many at a time and told apart by the mark of a word's end; they
    need none of the tokenizer's rules for normalising and splitting.
    """

    def __init__(self, model: str) -> None:
        _few_threads()
        super().__init__(self._by_parts)
        self.tokenizer = tokenizer = Tokenizer.from_str(model)
        self._mark = mark = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._last = np.zeros(tokenizer.get_vocab_size(), bool)
        self._last[[i for token, i in tokenizer.get_vocab().items() if mark and token.endswith(mark)]] = True
        if mark:
            bpe = json.loads(model)["model"]
            self._letters = Tokenizer(models.BPE(bpe["vocab"], [tuple(m.split(" ") if isinstance(m, str) else m) for m in bpe["merges"]], cache_capacity=0, end_of_word_suffix=mark))
            self._letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("Aa") == "aa"

    def split(self, text: str) -> list[str]:
        """The words of a text, in lower case if that can't change its ids.

        It could where the tokenizer composes characters before it lowers them, for
        a sigma at a word's end, and for special tokens, which are case-sensitive.
        """
        if self._lowers and "<" not in text and "\u03a3" not in text:
            lower = text.lower()
            text = lower if lower.isascii() or is_normalized("NFC", lower) else text
        return text.replace("\n", " ").split(" ")

    def _by_parts(self, words: list[str]) -> list[bytes]:
        """Encode words by their letters and the marks behind them, each part once."""
        letters = [w.rstrip(string.punctuation) for w in words]
        # Letters that turn into several characters in lower case may end in a mark of their own.
        letters = [a if len(a) < len(w) and a[-1:].lower().isalpha() and "<" not in w else w for a, w in zip(letters, words)]
        marks = [w[len(a):] for a, w in zip(letters, words)]
        new = list({*letters, *marks}.difference(self.known))
        ids = dict(zip(new, self._encode_new(new)))
        found = [[ids[part] if part in ids else self.known[part] for part in parts] for parts in (letters, marks)]
        return list(map(bytes.__add__, *found))

    def _encode_new(self, words: list[str]) -> list[bytes]:
        plain = [w for w in words if self._mark and w.isalpha() and (w.isascii() and w.islower() or w == w.lower() and is_normalized("NFC", w))]
        groups = [plain[i:i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)]
        ids = {}
        for group, encoded in zip(groups, self._letters.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False) if groups else ()):
            found = encoded.ids
            ids.update(zip(group, _by_word(found, np.concatenate(([True], self._last[found][:-1])), len(group)) or ()))
        rest = [w for w in words if w not in ids]
        ids.update(zip(rest, (id_bytes(e.ids) for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))))
        return [ids[w] for w in words]


def from_piece_model(data: bytes) -> Tokenizer:
    """Rebuild a SentencePiece model (unigram or BPE, its protobuf) as a fast tokenizer.

    The normaliser applies the model's character map, its handling of blanks
    and the word marker; unigram scores are taken over, BPE merges follow from
    the order of the pieces' scores; unknown characters fall back to bytes.
    """
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto.FromString(data)
    pieces, trained, rules = [(p.piece, p.score) for p in proto.pieces], proto.trainer_spec, proto.normalizer_spec
    unknown = next(i for i, p in enumerate(proto.pieces) if p.type == 2)
    if trained.model_type == 1:
        model = models.Unigram(pieces, unk_id=unknown, byte_fallback=trained.byte_fallback)
    elif trained.model_type == 2:
        ids = {piece: i for i, (piece, _) in enumerate(pieces)}
        merges = [(-p.score, ids[p.piece[:k]], ids[p.piece[k:]], p.piece[:k], p.piece[k:]) for p in proto.pieces if p.type == 1
                  for k in range(1, len(p.piece)) if p.piece[:k] in ids and p.piece[k:] in ids]
        model = models.BPE(ids, [m[3:] for m in sorted(merges)], unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=trained.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    tokenizer = Tokenizer(model)
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend("▁")] * rules.add_dummy_prefix + [normalizers.Replace(" ", "▁")]
    tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.decoder = decoders.Sequence([decoders.Replace("▁", " "), decoders.ByteFallback(), decoders.Fuse()] + [decoders.Strip(" ", 1, 0)] * rules.add_dummy_prefix)
    return tokenizer


class PieceIds(WordIds):
    """Encoder for a SentencePiece model through its rebuilt tokenizer.

    ``differing`` holds the words whose ids are not those of the SentencePiece
    library, ``changed`` those that don't decode to themselves. A word is what
    stands between two blanks; that is exact if no piece spans a word marker
    behind other characters, the model marks the start of a text and keeps all
    blanks. For other models a text counts as one word.
    """

    def __init__(self, data: bytes) -> None:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        _few_threads()
        super().__init__(self._checked)
        self.tokenizer, self.library = from_piece_model(data), SentencePieceProcessor(model_proto=data)
        rules = sentencepiece_model_pb2.ModelProto.FromString(data).normalizer_spec
        self.by_word = (rules.add_dummy_prefix and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
                        and not any("▁" in p.lstrip("▁") for p in self.tokenizer.get_vocab()))
        self._starts = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self._starts[[i for p, i in self.tokenizer.get_vocab().items() if p.startswith("▁")]] = True
        self._alone = [self.tokenizer.token_to_id("▁")]
        self.differing: set[str] = set()
        self.changed: set[str] = set()

    def _checked(self, words: list[str]) -> list[bytes]:
        """Encode words joined by blanks, compare with the library, and tell them apart by the marker that starts each."""
        joined = self.by_word and [w for w in words if w and "▁" not in w] or []
        groups = [joined[i:i + WORDS_AT_ONCE] for i in range(0, len(joined), WORDS_AT_ONCE)]
        texts, ids = [" ".join(g) for g in groups], {}
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        for group, text, mine, theirs, back in zip(groups, texts, encoded, self.library.encode(texts, num_threads=1), self.tokenizer.decode_batch(encoded, skip_special_tokens=False)):
            if mine == theirs and back == text:
                ids.update(zip(group, _by_word(mine, self._starts[mine], len(group)) or ()))
        rest = [w for w in words if w not in ids]
        encoded = [e.ids if w else self._alone for w, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))]
        self.differing.update(w for w, mine, theirs in zip(rest, encoded, self.library.encode(rest, num_threads=1)) if w and mine != theirs)
        self.changed.update(w for w, back in zip(rest, self.tokenizer.decode_batch(encoded, skip_special_tokens=False)) if w != back.replace(" ", "▁" if self.by_word else " "))
        ids.update(zip(rest, map(id_bytes, encoded)))
        return [ids[w] for w in words]

    def split(self, text: str) -> list[str]:
        if not text:
            return []
        if not self.by_word:
            return [text]
        if "  " in text or "▁" in text or text[0] == " " or text[-1] == " ":
            return [w[1:] for w in re.findall("▁+[^▁]*", "▁" + text.replace(" ", "▁"))]
        return text.split(" ")


def fingerprint(data: bytes | str) -> str:
    """A short name for a model's content."""
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()[:16]
