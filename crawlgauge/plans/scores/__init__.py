"""Jobs that combine a page's importance, relevance, keyword and emotion."""
