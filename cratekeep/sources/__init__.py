"""Readers and writers for input tables, snapshots, reports, folder trees and audio tags."""
