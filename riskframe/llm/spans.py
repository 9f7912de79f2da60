"""SQL builders for arrays of spans: structs of ``start`` and exclusive ``end``, as zero-based code point offsets.

All expressions operate on a single row and run in near-linear time, even for a text with a million spans.
"""

from __future__ import annotations


def let(body: str, /, **bindings: str) -> str:
    """Bind each expression to a name so that Spark evaluates it once, rather than for every array element."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def running(terms: str, op_template: str) -> str:
    """Compute an array's prefix scan by doubling. ``op_template`` is an associative operation such as ``{} + {}``."""
    stride = "shiftleft(1, level)"
    combined = f"IF(place < {stride}, term, {op_template.format(f'done[place - {stride}]', 'term')})"
    levels = "sequence(0, INT(log2(greatest(size(terms), 1))))"
    return let(
        f"aggregate({levels}, terms, (done, level) -> transform(done, (term, place) -> {combined}))",
        terms=terms,
    )


def merge_overlaps(spans: str, carried: tuple[str, ...] = ()) -> str:
    """Merge overlapping spans, which must be sorted by start. ``carried`` fields come from each group's first span."""
    fields = "".join(
        f"'{name}', parts[opener].{name}, " for name in (*carried, "start")
    )
    end = "reach[coalesce(get(openers, number + 1), size(parts)) - 1]"
    return let(
        f"transform(openers, (opener, number) -> named_struct({fields}'end', {end}))",
        parts=spans,
        reach=running("parts.end", "greatest({}, {})"),
        openers="filter(transform(parts, (part, at) -> at), at -> at = 0 OR parts[at].start >= reach[at - 1])",
    )


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Replace sorted, disjoint spans, if any, with ``replacement``, a SQL expression that may reference ``span``."""

    def slice_gap(span_index: str, end: str) -> str:
        # Fixed-width UTF-32 allows random access. Prepend a BOM so decoding doesn't strip one at the start of the gap.
        start = f"coalesce(get(cuts, {span_index} - 1).end, 0)"
        return f"decode(X'0000FEFF' || substring(wide, 4 * {start} + 1, 4 * ({end} - {start})), 'UTF-32')"

    prefix = f"array_join(transform(cuts, (span, number) -> {slice_gap('number', 'span.start')} || {replacement}), '')"
    replaced = let(
        f"{prefix} || {slice_gap('size(cuts)', 'INT(length(wide) / 4)')}",
        wide="encode(given.whole, 'UTF-32')",
    )
    inputs = f"named_struct('whole', {text}, 'cuts', {spans})"
    return let(
        f"IF(size(cuts) = 0, given.whole, {replaced})", given=inputs, cuts="given.cuts"
    )
