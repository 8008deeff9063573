"""Pure-Python reference implementation of the strict CSV parsing rules."""

from datetime import datetime


def split_line(line: str) -> list[str]:
    """Split a CSV line into fields, returning an empty list if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state == "quoted":
            fields[-1] += character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state in ("start", "closed"):
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif character == '"' or state == "closed":
            return []
        else:
            fields[-1] += character
            state = "bare"
    return [] if state == "quoted" else fields


def parse_value(text: str, dtype: str):
    """Parse a field as the SQL type ``dtype``, returning None if it is empty or invalid."""
    try:
        if dtype == "int" and set(text) <= set("+-0123456789"):
            return int(text) if -(2**31) <= int(text) < 2**31 else None
        if dtype == "double" and set(text) <= set("+-.eE0123456789"):
            return float(text)
        if dtype == "timestamp_ntz" and len(text) == 19:
            timestamp = datetime.fromisoformat(text)
            return timestamp if str(timestamp) == text else None
    except ValueError:
        return None
    return text if text and dtype == "string" else None
