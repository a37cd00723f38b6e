"""The catalogue's data pipelines, one package per stage.

Each package has the same structure: modules of DataFrame transformations, ``jobs`` that read and
write given locations, ``queries`` that each compute one result from a catalog directory, and
``sql``, which holds equivalent plain SQL so that tests can compare the two.
"""
