"""Token files, sampled pieces, packed sequences and web archives: round trips."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from linerecords.llm import archives, packing, pieces, token_files
from linerecords.llm.encoding import TextEncoder

from .made import docs, documents, empty

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_encoding_by_pieces_gives_the_ids_of_the_whole_text(path):
    whole, fast = Tokenizer.from_file(path), TextEncoder(path, max_pieces=50)
    odd = ["a  b", "　　 x", "a \x1d b", "it's  's <|endoftext|> x", "a  <|endoftext|>b <|startoftext|>", "É ́", " ", "\n\n a"]
    texts = [*odd, *(t for _, t in documents())] * 2
    for text, ids in zip(texts, fast.encode(texts), strict=True):
        assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_words_before_marks_are_encoded_once(path):
    whole, fast = Tokenizer.from_file(path), TextEncoder(path)
    # Made-up words: with marks, signs and accents that join the letter before them or do not.
    texts = ["Noël, noël. noël; noël", " don't 'send' it's, ÀÉÿ! x×, a÷. e\u0301, é\u0301. ñ\u0338, <\u0338 a<\u0338",
             " straße-Straße (ab)cd, a1, 1a, a\u2014, b\u2014. \u4e2d, \u0130, \u03a3. a_b \xaa, \xb5."]
    for text, ids in zip(texts, fast.encode(texts), strict=True):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
    assert sorted(piece for piece in fast._known if "noël".encode() in piece) == [" noël".encode()]


def test_token_files_hold_all_ids_in_order(spark, docs, empty, tmp_path):
    whole = Tokenizer.from_file(WORDS)
    rows = sorted((r for r in documents()), key=lambda r: (r[0] is not None, r[0] or 0))
    token_files.write_token_files(docs, f"{tmp_path}/all", WORDS, 2)
    found = token_files.read_token_files(spark, f"{tmp_path}/all").orderBy("start").collect()
    assert [r.doc_id for r in found] == [r[0] for r in rows]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    expected = sorted(_crc([*whole.encode(t or "", add_special_tokens=False).ids, 2]) for _, t in rows)
    assert sorted(r.ids_crc32 for r in found) == expected
    token_files.write_token_files(empty, f"{tmp_path}/none", WORDS, 2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_unpack(bits):
    ids = np.random.default_rng(bits).integers(0, 2 ** bits, 1001)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert token_files.unpack(np.frombuffer(packed, dtype=np.uint8), bits, 1001).tolist() == ids.tolist()


def test_sampled_pieces_decode_to_the_text(docs, empty):
    first = {r.text: r.ids for r in pieces.decode_pieces(pieces.encode_pieces(docs, PIECES), PIECES).collect()}
    assert set(first) == {t for _, t in documents()}
    again = pieces.encode_pieces(docs.repartition(7), PIECES)
    assert {tuple(r.ids or ()) for r in again.collect()} == {tuple(ids or ()) for ids in first.values()} | {
        tuple(r.ids or ()) for r in pieces.encode_pieces(docs, PIECES).collect()}
    other = pieces.encode_pieces(docs, PIECES, seed=1).filter("doc_id = 48").first().ids
    assert other != first[documents()[[i for i, _ in documents()].index(48)][1]]
    assert pieces.encode_pieces(empty, PIECES).count() == 0


def test_segmentations_are_drawn_by_their_probability():
    lattice = pieces.PieceLattice(PIECES)
    found = lattice.encode(["the"] * 20_000, np.arange(20_000))
    times = defaultdict(int)
    for ids in found:
        times[tuple(ids)] += 1
    weight = {ids: np.exp(lattice._weight[list(ids)].sum()) for ids in times}
    for ids, n in times.items():
        share = weight[ids] / sum(weight.values())
        assert abs(n / 20_000 - share) < 0.02


def test_packed_sequences_hold_every_piece_once(docs, empty):
    found = packing.pack(packing.token_pieces(docs, BYTES, 2, 64), 64).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in found:
        assert len(r.ids) == 4 * r.length and r.length <= 64 and (r.piece == 0 or r.length == 64)
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.start, r.ids))
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
    total = sum(r.length for r in found)
    assert len(sequences) <= 1.02 * total / 64 + 1
    whole, expected = Tokenizer.from_file(BYTES), defaultdict(list)
    for doc_id, text in documents():
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        expected[doc_id] += [(a, ids[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
    assert {i: sorted(t) for i, t in texts.items()} == {i: sorted(t) for i, t in expected.items()}
    assert packing.pack(packing.token_pieces(empty, BYTES, 2)).count() == 0


def test_plans_use_up_every_length():
    rng = np.random.default_rng(2)
    for n in (0, 1, 5000, 300_000):
        counts = np.bincount(np.minimum(rng.lognormal(5, 1.2, n).astype(int) + 1, 1024), minlength=1025)
        plan = packing.plan_sequences(counts)
        used = np.zeros(1025, dtype=int)
        for lengths, repeats in plan:
            assert sum(lengths) <= 1024
            np.add.at(used, list(lengths), repeats)
        assert (used == counts).all()
        least = -(-(counts * np.arange(1025)).sum() // 1024)
        assert sum(r for _, r in plan) <= least * 1.002 + 1


def _arc(version, records):
    fields = {1: "URL IP-address Archive-date Content-type Archive-length",
              2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    about = f"{version} 0 test\n{fields[version]}\n"
    out = f"filedesc://t.arc 0.0.0.0 20260301000000 text/plain {len(about)}\n{about}\n".encode()
    more = "" if version == 1 else " 200 - - 0 t.arc"
    for url, block in records:
        out += f"{url} 192.0.2.1 20260301123456 text/html{more} {len(block)}\n".encode() + block + b"\n"
    return out


def test_arc_files_become_warc_records(spark, tmp_path):
    big = b"<p>\r\n\r\nWARC/1.1 " + b"x" * 1000
    http = lambda key, body: b"HTTP/1.1 200 OK\r\nX-Record-Key: %d\r\n\r\n" % key + body
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "part-0").write_bytes(_arc(1, [("http://a/x y", http(1, big)), ("dns:a", b"192.0.2.7")]))
    (tmp_path / "arc" / "part-1").write_bytes(_arc(2, [("http://b/", http(9, big)), ("http://c/", http(3, b"")),
                                                       ("http://d/", http(4, b"s" * 999)), ("http://e/", http(5, b"s" * 999))]))
    archives.convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")
    found = {r.uri: r for r in archives.read_warc(spark, f"{tmp_path}/warc").collect()}
    assert {u: (r.key, r.record_type, r.payload_bytes, r.refers_to) for u, r in found.items()} == {
        "http://a/x y": (1, "revisit", len(big), 9), "http://b/": (9, "response", len(big), None),
        "dns:a": (None, "resource", 9, None), "http://c/": (3, "response", 0, None),
        "http://d/": (4, "response", 999, None), "http://e/": (5, "response", 999, None)}
    assert found["http://a/x y"].payload_digest == found["http://b/"].payload_digest


def test_broken_archives_are_reported():
    whole = _arc(1, [("http://a/", b"abc")])
    with pytest.raises(ValueError, match="declares"):
        list(archives.arc_records(whole[:-2]))
