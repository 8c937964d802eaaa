"""Web server access log analytics: top URLs, visits, navigation and abusive clients."""
