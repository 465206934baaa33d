"""Graph operators that take and return DataFrames.

*Edges* have the schema ``(src string, dst string, weight bigint)`` and contain no nulls. A *route table*
has the columns ``(node, distance, hops, path)``; the last three are null for unreached nodes.
"""
