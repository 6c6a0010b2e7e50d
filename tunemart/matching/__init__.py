"""Match plays to catalogue songs when exact text matching is not enough."""
