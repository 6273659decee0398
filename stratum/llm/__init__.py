"""Operations that prepare text corpora for training language models.

Each module holds one operation on DataFrames: chat formatting, benchmark
decontamination, token counts, toxicity, nearest neighbours, language-model
scores, quality, secret scans, near-duplicates and source mixing. ``reports``
applies them to whole tables of a data folder.
"""
