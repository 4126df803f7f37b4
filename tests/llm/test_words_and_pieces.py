"""Source differences, collocations and SentencePiece ids against brute force and the
library.  All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from newslens.llm import queries
from newslens.llm.divergence import shares, source_divergence
from newslens.llm.pieces import Pieces
from tests.conftest import data_dir

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of few words with odd signs; null and empty values; repeats; clashing columns."""
    rng = random.Random(4)
    parts = ["Oil", "oil", "price", "Prix", "état", "É", "x-ray", "new york", "new  york", ",", ".", "\t", "\n", "a_b", "9", "中文", "\xa0"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randrange(40))), rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "É", None]), 7, "x")
            for i in range(300)]
    rows += [(300, None, "en", "a", 7, "x"), (301, "", "xx", "silent", 7, "x"), (302, "new york " * 5000, "en", "b", 7, "x"), rows[0], rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, term string")


def by_hand(rows, min_docs, prior, top):
    n_docs, counts, out = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
        n_docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    for lang in n_docs:
        kept = [t for t, n in n_docs[lang].items() if n >= min_docs]
        of = {s: c for (k, s), c in counts.items() if k == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + prior) // (sum(c[k] for k in kept) + prior * len(kept)) for t in kept}
        whole, p = share(sum(of.values(), Counter())), {s: share(c) for s, c in of.items()}
        for s in of:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in of if o != s]
            terms = [(whole[t] - p[s][t], t.encode()) for t in kept if of[s][t] and p[s][t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(ranked)]
    return sorted(out)


def test_source_differences_equal_a_count_by_hand(docs):
    rows = [(r.text, r.lang, r.source) for r in docs.collect()]
    for min_docs, top in ((20, 3), (10_000, 50)):
        got = sorted(map(tuple, source_divergence(docs, min_docs=min_docs, top_terms=top).collect()))
        assert got == by_hand(rows, min_docs, 5, top)


def test_shares_are_exact_for_large_counts():
    count, total = np.array([8 * 10**14, 3]), np.array([8_999 * 10**11] * 2)
    assert shares(count, total, 7, 5).tolist() == [1 + 10**9 * (int(c) + 5) // (int(t) + 35) for c, t in zip(count, total)]


def phrases_by_hand(rows, least, top):
    counts, out = defaultdict(Counter), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 6):
                counts["und" if lang is None else lang].update(tuple(w[i:i + n]) for i in range(len(w) - n + 1))
    for lang, f in counts.items():
        n = sum(v for k, v in f.items() if len(k) == 1)
        frequent = {k: v for k, v in f.items() if len(k) > 1 and v >= least}
        inside = {k[i:j] for k, v in frequent.items() for i in range(len(k)) for j in range(i + 2, len(k) + 1)
                  if j - i < len(k) and v >= f[k[i:j]]}
        ranked = []
        for k, a in frequent.items():
            if k not in inside:
                score, cut = min((1000 * a * n // (f[k[:i]] * f[k[i:]]), i) for i in range(1, len(k)))
                ranked.append((-score, -a, " ".join(k).encode(), f[k[:cut]], f[k[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def test_pieces_equal_the_librarys():
    from sentencepiece import SentencePieceProcessor
    library, pieces, rng = SentencePieceProcessor(model_file=MODEL), Pieces(open(MODEL, "rb").read(), keep_units=500), random.Random(2)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "中", "①", "ﬁ", "▁", "hell", "o", "ing", "\x00", "<s>", "<0x0A>", "'s", "0", "--", "🙂", "aaaa"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(4000)]
    texts += ["".join(rng.choices("aeinrst ▁", k=rng.randrange(60))) for _ in range(2000)] + [" " * k + "x" + " " * k for k in range(60)]
    for text in [*texts, "ab" * 50_000, " " * 50_000]:
        ids = pieces.encode(text).tolist()
        assert ids == library.encode(text) and pieces.decode(ids) == library.decode(ids), ascii(text[:80])
    for _ in range(4000):
        ids = [rng.randrange(rng.choice((300, 32_000))) for _ in range(rng.randrange(7))]
        assert pieces.decode(ids) == library.decode(ids), ids


def test_piece_digests_of_a_dataset(spark):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=MODEL)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = Counter()
    for r in spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet")).collect():
        ids = library.encode(r.text or "")
        want[r.doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))] += 1
    assert Counter(map(tuple, queries.document_pieces(spark, data_dir("odd")).collect())) == want
