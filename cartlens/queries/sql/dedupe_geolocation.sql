SELECT DISTINCT * FROM geolocation
