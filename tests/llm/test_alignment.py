from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from clicktrail.llm.alignment import _BYTE_OF, align_documents


def brute_force(texts, tokenizer_dir):
    """Each text tokenised whole; every token compared with every other by its bytes."""
    first = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))

    def ranges(ids, as_bytes):
        at, out = 0, []
        for i in ids:
            out.append((i, at, at + len(as_bytes(i))))
            at = out[-1][2]
        return out, b"".join(map(as_bytes, ids))

    def first_bytes(i):
        return bytes(_BYTE_OF[c] for c in first.id_to_token(i))

    def second_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    found, held = {}, Counter()
    for n, text in enumerate(texts):
        whole = b" " + (text or "").encode()
        a, a_bytes = ranges(first.encode(" " + (text or ""), add_special_tokens=False).ids, first_bytes)
        b, b_bytes = ranges(second.encode(text or ""), second_bytes)
        if text and a_bytes == b_bytes == whole:
            links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
            cuts = sorted({e for *_, e in a} & {f for *_, f in b})
            groups = [
                ",".join(str(x) for x, s, e in a if low <= s < high) + "|" + ",".join(str(y) for y, t, f in b if low <= t < high)
                for low, high in zip([0, *cuts], cuts)
            ]
            found[n] = len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
            held.update(set(links))
    best = Counter()
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    zeros = (0, 0, 0, 0, 0, 0, "")
    return {
        n: (*found[n][:3], len(links := found[n][3]), sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links), found[n][4])
        if n in found
        else zeros
        for n in range(len(texts))
    }


def test_matches_brute_force(spark, documents, tokenizer_dir):
    texts = [
        "The cat sat on the mat. The cats, unhappily!",
        "The cat sat on the mat. The cats, unhappily!",
        " spaces  before and   between \n\n\tand after  ",
        "naïve Übermäßigkeit 漢字かな交じり文 🙂👩‍👩‍👧 ﬁ①𐍈",
        "<|endoftext|> and <s> and <0x41> are ordinary text",
        "a mark ▁ that stands for a space",
        "it's we're x's 12345 a1b2 $$$     end",
        "\x00\x1c\x85 control",
        "words " * 3000,
        "",
        None,
        " ",
        "x",
    ]
    files = [os.path.join(tokenizer_dir, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    out = {r.doc_id: tuple(r)[1:] for r in align_documents(documents(texts), *files).collect()}
    assert out == brute_force(texts, tokenizer_dir)
    assert out[5] == out[9] == (0, 0, 0, 0, 0, 0, "")


def test_empty_table(spark, documents, tokenizer_dir):
    files = [os.path.join(tokenizer_dir, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert align_documents(documents(["x"]).where("doc_id < 0"), *files).count() == 0
