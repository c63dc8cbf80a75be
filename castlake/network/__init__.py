"""Graph analysis of actors who appear in the same films.

Traversals always use the bipartite actor-film graph, so the much larger table of all co-star pairs
is never materialized.
"""
