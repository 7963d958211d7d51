"""Processing of live outage feed polls: county summaries, XML documents and reliability indices."""
