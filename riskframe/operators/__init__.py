"""DataFrame-to-DataFrame operators.

The top-level modules provide distributed building blocks: ordering, quantiles, exact-size splits
and skew-safe joins. The subpackages follow the risk model lifecycle:
``cleaning``, ``features``, ``selection``, ``sampling``, ``models`` and ``evaluation``.
"""
