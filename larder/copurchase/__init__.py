"""Market-basket analysis: product co-occurrence and the resulting co-purchase graph."""
