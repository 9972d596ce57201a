"""Operators for preparing language-model training data.

Each module holds one operator over a table of texts, and ``queries`` applies
them to the shared tables.  Common rules, unless a docstring says otherwise:

* a null text counts as an empty text;
* rows are never dropped or merged because they repeat: each input row gives its
  own result, and ties are broken by the smallest id;
* an empty table gives an empty result with the same columns;
* further columns of the input are ignored or, in filters, passed through.
"""
