"""Token alignment against a plain version that compares all byte offsets."""

import hashlib
import os
from collections import Counter

import pytest

from tessera.llm import alignment
from tests.llm.conftest import prose


def byte_of_symbol():
    """The byte that each symbol of a byte-level vocabulary stands for: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def expected(texts):
    """doc_id to its row, from groups found by comparing the two sets of offsets."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder, symbols = os.environ["TOKENIZER_DIR"], byte_of_symbol()
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    linked, rows = {}, {}
    for doc, text in texts:
        encoded = first.encode(" " + (text or ""), add_special_tokens=False)
        a, b = encoded.ids, second.encode(text or "")
        bytes_a = [bytes(symbols[s] for s in t) for t in encoded.tokens]
        bytes_b = [bytes([i - 3]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        data = (" " + (text or "")).encode()
        groups, links = [], Counter()
        if text and b"".join(bytes_a) == data == b"".join(bytes_b):
            i = j = 0
            while i < len(a):
                group_a, group_b, left, right = [a[i]], [b[j]], len(bytes_a[i]), len(bytes_b[j])
                i, j = i + 1, j + 1
                while left != right:
                    if left < right:
                        group_a.append(a[i])
                        left, i = left + len(bytes_a[i]), i + 1
                    else:
                        group_b.append(b[j])
                        right, j = right + len(bytes_b[j]), j + 1
                groups.append((group_a, group_b))
                links.update((x, y) for x in group_a for y in group_b)
        else:
            a, b = [], []
        linked[doc] = links
        text_of = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        rows[doc] = [len(a), len(b), len(groups), sum(links.values()), hashlib.sha256(text_of.encode()).hexdigest() if groups else ""]
    counts = Counter(pair for links in linked.values() for pair in links)
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(most.get(x, 0), n)
    for doc, links in linked.items():
        rows[doc][4:4] = [sum(n for p, n in links.items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in links.items())]
    return {doc: tuple(row) for doc, row in rows.items()}


@pytest.fixture(scope="module")
def mixed():
    texts = [prose(i, 30 + i) for i in range(12)]
    texts += [None, "", " ", "a", "  two  spaces ", "tab\tline\n\n\nbreaks\r\n", "naïve café 你好世界，今天天气很好。 привет мир", "😀👩‍👩‍👧 é", "<|endoftext|> <s> </s> <0x41> <unk>",
              "under▁score", "don't stop 12345 3.14 --- *** #hash @name http://example.com/?q=1", "x" * 3000, "ab " * 4000, texts[3], texts[3], "\x00\x01 nul",
              "ﬁ ligature", prose(77, 20_000), "\n" * 2000 + "end", "  　wide"]
    return list(enumerate(texts))


@pytest.mark.parametrize("common", [alignment.COMMON_PAIRS, 5])
def test_alignment_equals_the_plain_version(spark, mixed, tmp_path, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in mixed], "doc_id long, text string, key string, row int")
    rows.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = alignment.aligned_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(mixed)
    assert {r[0]: tuple(r[1:]) for r in found} == expected(mixed)


def test_no_documents_and_very_long_blanks(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.aligned_documents(spark, str(tmp_path)).count() == 0
    blank = spark.createDataFrame([(1, " " * 1_000_000 + "a")], "doc_id long, text string")
    row = alignment.align(blank, os.environ["TOKENIZER_DIR"]).first()
    assert row.n_a > 0 and row.n_b > 0 and row.n_links >= row.n_groups > 0
