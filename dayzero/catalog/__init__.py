"""Campaign sheet processing: catalog, geographic scope, overlap detection and uploads."""
