"""Texts made up for the tests: none, empty, without words, short, long and repeated."""

ODD_TEXTS = [None, "", "   \n ", "one", "é 漢字  x", "!!! ...", "12 34", "a" * 3000, "same same same same same same same"]
