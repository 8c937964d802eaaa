"""Visitor traffic and behaviour metrics: page views, unique visitors, sessions and carts."""
