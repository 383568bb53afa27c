"""Investigation tools: name screening, identity matching and funds tracing."""
