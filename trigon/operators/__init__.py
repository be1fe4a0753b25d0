"""Graph operators that take and return DataFrames.

``edges`` normalises raw pairs, ``triangles`` counts and lists triangles,
``skew`` splits hot join keys, ``metrics`` derives coefficients and profiles,
``truss`` computes truss numbers and communities, ``incremental`` finds the
triangles closed by new edges, ``approx`` estimates, ``recommend`` ranks
unjoined pairs and ``temporal`` dates triangles.
"""
