from hypothesis import given, settings
from hypothesis import strategies as st

from csvlake.functions.csvtext import decode_body, split_records, unique_names
from reference_parser import parse


def test_quoting_cases():
    text = 'id,t\n1,"a,b"\n2,"say ""hi"", ok"\n3,"l1\nl2"\n\n4,c:\\x\n5,""\n6," pad "'
    records, blank = split_records(text)
    assert records[0] == ["id", "t"]
    assert [r[1] for r in records[1:]] == ["a,b", 'say "hi", ok', "l1\nl2", "c:\\x", "", " pad "]
    assert blank == 1


def test_crlf_and_quoted_cr():
    records, blank = split_records('a,b\r\n1,"x\r\ny"\r\n\r\n2,\r')
    assert records == [["a", "b"], ["1", "x\r\ny"], ["2", "\r"]]
    assert blank == 1


def test_lone_cr_is_not_a_record_end():
    assert split_records("a\n1\r2\n") == ([["a"], ["1\r2"]], 0)


def test_unterminated_quote_keeps_rest():
    assert split_records('a\n"open\nrest') == ([["a"], ["open\nrest"]], 0)


def test_ragged_rows():
    records, _ = split_records('a,b,c\n4,5\n"4,,,",5\n6,7,8,9\n6,7,8,\n')
    assert [len(r) for r in records] == [3, 2, 2, 4, 4]


def test_bom_and_invalid_utf8():
    text, bad = decode_body(b"\xef\xbb\xbfa\nDo\xf1a\n")
    assert not text.startswith("\ufeff")
    assert bad
    assert split_records(text)[0] == [["a"], ["Do\ufffda"]]
    assert decode_body(b"a,b\n") == ("a,b\n", False)


def test_unique_names():
    assert unique_names(["a", "a", "", "B", "b"]) == ["a", "a.1", "Unnamed: 2", "B", "b.1"]
    assert unique_names(["x", "X", "x.1"]) == ["x", "X.1", "x.1.1"]
    assert unique_names(["id", "id", "", "Code", "code"]) == ["id", "id.1", "Unnamed: 2", "Code", "code.1"]


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=['a', 'b', ',', '"', "\n", "\r", " ", "é"], max_size=60))
def test_matches_reference_parser(text):
    assert split_records(text) == parse(text)
