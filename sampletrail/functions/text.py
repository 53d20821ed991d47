"""Text cleaning. Trimming removes spaces only, and accents are never normalised."""


def sql_literal(value: str) -> str:
    """Quote a string as a SQL literal, escaping all ASCII punctuation so it cannot be interpreted as syntax."""
    escaped = (
        f"\\u{ord(char):04x}" if char.isascii() and not char.isalnum() else char
        for char in value
    )
    return f"'{''.join(escaped)}'"


def empty_as_null(text: str) -> str:
    """Convert empty strings to null. Strings containing only spaces are preserved."""
    return f"CASE WHEN {text} <> '' THEN {text} END"


def trimmed_or_null(text: str) -> str:
    """Trim the text, returning null if the result is empty."""
    return empty_as_null(f"trim({text})")


def has_text(text: str) -> str:
    """Check whether the text is non-empty after trimming."""
    return f"(trim({text}) <> '')"


def name_key(name: str) -> str:
    """Normalise a handle into a join key by trimming and lowercasing it."""
    return f"lower(trim({name}))"


def contains_any(text: str, *words: str) -> str:
    """Check whether the text contains any of the given words, ignoring case."""
    return (
        "("
        + " OR ".join(
            f"contains(lower({text}), {sql_literal(word.lower())})" for word in words
        )
        + ")"
    )


def concat_matching_names(conditions: dict[str, str]) -> str:
    """Join the names whose condition is true into a comma-separated string, preserving their order."""
    case_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {case_exprs})"
