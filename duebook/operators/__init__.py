"""DataFrame transformations: the ledger's business rules and the utilities that make them scale.

They expect trimmed keys and codes, as provided by :class:`duebook.Ledger`, and can be chained with
``DataFrame.transform``.
"""
