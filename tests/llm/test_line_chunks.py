from storeroom.llm.line_chunks import without_repeated_chunks


def expected(rows):
    """Remove each two neighbouring lines that stood somewhere before, one text after the other."""
    seen, out = {}, {}
    for doc_id, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        if text is None:
            out[doc_id] = (None, 0)
            continue
        lines, gone = text.split("\n"), set()
        filled = [i for i, line in enumerate(lines) if line.strip()]
        for a, b in zip(filled, filled[1:], strict=False):
            first = seen.setdefault("\n".join(lines[a: b + 1]), (doc_id, a, b))
            if first != (doc_id, a, b):
                gone |= set(range(a + (first[0] == doc_id and first[2] == a), b + 1))
        out[doc_id] = ("\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone))
    return out


def test_first_occurrence_stays(documents, prose):
    block = "\n".join(prose(i, 6) for i in range(40))
    rows = [(i, "\n".join(prose(100 * i + j, 5) for j in range(i % 7)) + "\n" + (block if i % 3 == 0 else prose(i, 9)), "s") for i in range(30)]
    rows += [(50, None, "s"), (51, "", "s"), (52, "\n\n\n\n\n\n", "s"), (53, "\n\n\n\n\n\n", "s"), (54, block + "\n" + block, "s"), (55, "é\r\n" * 9000, "s")]
    found = without_repeated_chunks(documents([*rows, (None, block, "s")])).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in found if r.doc_id is not None} == expected(rows)
    assert [r.text for r in found if r.doc_id is None] == [block]
    assert sum(r.removed_lines for r in found) > 300
    assert without_repeated_chunks(documents([])).count() == 0


def test_repeated_blocks_go_whole(documents, prose):
    blocks = ["\n".join(prose(100 * i + j, 5) for j in range(2 + i % 4)) for i in range(40)]
    rows = [(i, f"{prose(5000 + i, 5)}\n{block}\n{prose(6000 + i, 5)}", "s") for i, block in enumerate(blocks)]
    rows += [(100 + i, f"new\n{i}\n{block}\nend {i}", "s") for i, block in enumerate(blocks)]
    rows += [(200, "Title\n\nabout birds", "s"), (201, "Title\n\nabout trees", "s")]
    found = {r.doc_id: r.text for r in without_repeated_chunks(documents(rows)).collect()}
    assert found == {i: text for i, text, _ in rows if i < 100 or i >= 200} | {100 + i: f"new\n{i}\nend {i}" for i in range(40)}
