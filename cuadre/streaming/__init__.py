"""Tables maintained incrementally with Structured Streaming.

Owners record entries months after the fact, so no job uses a watermark and late data is never
dropped. Results do not depend on arrival order, batch boundaries or restarts.
"""
