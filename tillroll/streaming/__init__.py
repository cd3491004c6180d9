"""Tables maintained incrementally with Structured Streaming.

Bills can arrive weeks late and must all be counted, so no job sets a watermark. Each job produces the same table
regardless of input batching or order, and resumes from its checkpoint without data loss or duplicates.
"""
