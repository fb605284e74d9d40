from panelkit.llm import line_quality as quality

# Made up for the test.
GOOD = "The river runs past the old mill, and people walk there in the evening. In summer some of them swim, while others read under the trees."


def test_rules_per_line():
    assert quality.line_fault(b"A plain sentence ends here.") is None
    assert quality.line_fault(b"He said so. Anna Weber, 12 May") is None
    assert quality.line_fault(b"Home | News | Sport | Contact") == "navigation"
    assert quality.line_fault(b"All rights reserved.") == "boilerplate"
    assert quality.line_fault(b"BUY!! NOW!! CHEAP!!") == "punctuation"
    assert quality.line_fault(b"no sentence at all") == "punctuation"


def test_repeated_words():
    words = [b"w%d" % i for i in range(30)]
    assert quality.repeated_words(words) == 0
    assert quality.repeated_words(words[:10] + words[20:] + words[:10]) == 20
    assert quality.repeated_words([b"a"] * 9) == 9 and quality.repeated_words([b"a"] * 8) == 0


def test_documents(docs_of):
    texts = [GOOD, GOOD + "\nHome | News | Sport\n\n", "Home | News | Sport | " * 9 + "\n" + GOOD[:40], None, "", "Too short.", "same words again " * 30,
             "é # x y\n \n" + GOOD + "\n" + GOOD]
    rows = {r["doc_id"]: r for r in quality.filter_by_lines(docs_of(texts)).collect()}
    assert [rows[i]["kept"] for i in range(8)] == [True, True, False, False, False, False, False, False]
    assert rows[1]["text"] == GOOD + "\n\n" and rows[3]["text"] is None
    assert rows[3]["n_words"] == 0 and rows[3]["base_failed"]
    assert rows[7]["n_dup_lines"] == 1 and rows[7]["n_symbols"] == 1
    assert rows[7]["word_chars"] == len("".join(texts[7].replace(" ", "_").split())) and rows[7]["score"] == "x"


def test_empty_table(docs_of):
    assert quality.filter_by_lines(docs_of(["a"]).limit(0), with_text=False).count() == 0
