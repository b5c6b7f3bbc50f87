import numpy as np
import pytest
import xxhash

from layerwise.llm import simhash


def union_find(values, max_bits):
    parent = list(range(len(values)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= max_bits:
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(values))]


def groups(labels):
    found = {}
    for i, label in enumerate(labels):
        found.setdefault(label, []).append(i)
    return sorted(found.values())


def spread(centre, copies, flips, rng):
    """Made-up fingerprints a few random bits away from a centre."""
    out = np.full(copies, centre, np.uint64)
    for _ in range(flips):
        out ^= np.uint64(1) << rng.integers(0, 64, copies).astype(np.uint64)
    return out


@pytest.mark.parametrize("max_bits", [0, 1, 4, 7])
def test_index_links_what_brute_force_links(max_bits):
    rng = np.random.default_rng(max_bits)
    parts = [rng.integers(0, 1 << 63, 150, dtype=np.uint64), np.arange(20, dtype=np.uint64)]
    parts += [spread(c, 12, flips, rng) for c in rng.integers(0, 1 << 63, 6, dtype=np.uint64) for flips in (2, 5)]
    x, member = simhash.link_group(np.unique(np.concatenate(parts)), max_bits)
    assert groups(member.tolist()) == groups(union_find(x.tolist(), max_bits))


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_votes_over_shingles():
    texts = [None, "", " \t", "One", "a B c", "É a b c d e f É", "x " * 5000 + "y"]
    assert [simhash.fingerprint(t and t.encode(), 4) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_groups_over_a_table_with_odd_rows(spark):
    words = [f"w{i}" for i in range(400)]
    near = [*words]
    near[200] = "changed"
    rows = [
        (7, " ".join(words), "x"), (3, " ".join(words).upper(), "x"), (5, " ".join(near), None), (9, None, "x"), (8, "", "x"),
        (4, "something else entirely in this text", "x"), (4, "something else entirely in this text", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    prints = [plain_fingerprint(r[1]) for r in rows]
    least = union_find(prints, 4)
    members = {label: min(rows[i][0] for i in range(len(rows)) if least[i] == label) for label in least}
    assert got == sorted((rows[i][0], members[least[i]]) for i in range(len(rows)))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(members.values()))


def test_one_row_of_each_component_stays_whatever_its_id(spark):
    # Made-up rows: missing ids, and ids that different texts share.
    one, two, three, four = ("".join(f"{name}{i} " for i in range(50)) for name in "abcd")
    rows = [(None, one), (None, one), (None, two), (4, two), (4, three), (4, four), (4, four), (5, four), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text or "") for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, one), (4, two), (4, three), (4, four), (None, "")], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0
