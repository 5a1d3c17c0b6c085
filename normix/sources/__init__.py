"""Reading observation tables and raw text files of numbers."""
