"""A deliberately simple character-by-character CSV reader used as a test oracle."""


def parse(text):
    records, blank = [], 0
    fields, field = [], []
    in_quotes = False
    field_start = True
    has_chars = False
    i, n = 0, len(text)
    while i < n:
        c = text[i]
        if in_quotes:
            if c == '"':
                if i + 1 < n and text[i + 1] == '"':
                    field.append('"')
                    i += 2
                    continue
                in_quotes = False
                i += 1
                continue
            field.append(c)
            i += 1
            continue
        if c == '"' and field_start:
            in_quotes = True
            field_start = False
            has_chars = True
            i += 1
            continue
        if c == ",":
            fields.append("".join(field))
            field = []
            field_start = True
            has_chars = True
            i += 1
            continue
        if c == "\n" or (c == "\r" and i + 1 < n and text[i + 1] == "\n"):
            if has_chars:
                fields.append("".join(field))
                records.append(fields)
            else:
                blank += 1
            fields, field = [], []
            field_start, has_chars = True, False
            i += 2 if c == "\r" else 1
            continue
        field.append(c)
        field_start = False
        has_chars = True
        i += 1
    if has_chars:
        fields.append("".join(field))
        records.append(fields)
    return records, blank
