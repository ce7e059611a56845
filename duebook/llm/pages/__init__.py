"""Main text extraction from web pages using an LSTM block labeller."""

from duebook.llm.pages.extraction import extract_main_text, train_block_labeller
from duebook.llm.pages.lstm import BlockLabeller

__all__ = ["BlockLabeller", "extract_main_text", "train_block_labeller"]
