"""Random geometries on a coarse grid, where touching, overlapping and collinear edges are common."""

import math
import random

from tests.support import text
from tests.support.planar import signed_area


class GeometryGenerator(random.Random):
    """Generate random geometries on a grid of ``size`` steps of ``step`` units from ``origin``."""

    def __init__(self, seed, size=8, step=1.0, origin=(0.0, 0.0)):
        super().__init__(seed)
        self.size = size
        self.step = step
        self.origin = origin

    def place(self, grid_points):
        x, y = self.origin
        return [(x + i * self.step, y + j * self.step) for i, j in grid_points]

    def corner(self):
        return self.randint(0, self.size), self.randint(0, self.size)

    def point(self):
        return text.point(*self.place([self.corner()])[0])

    def walk(self, num_vertices, max_step=3):
        vertices = [self.corner()]
        while len(vertices) < num_vertices:
            vertices.append(
                tuple(
                    value + self.randint(-max_step, max_step) for value in vertices[-1]
                )
            )
        return self.place(vertices)

    def line(self):
        parts = [
            self.walk(self.randint(2, 6)) for _ in range(self.choice([1, 1, 1, 2, 3]))
        ]
        return text.line(
            *(part + part[:1] if self.random() < 0.15 else part for part in parts)
        )

    def star(self, i, j, min_length=1, max_length=3):
        """Return a simple ring around a grid point, with a vertex in each of eight directions."""
        directions = [
            (1, 0),
            (1, 1),
            (0, 1),
            (-1, 1),
            (-1, 0),
            (-1, -1),
            (0, -1),
            (1, -1),
        ]
        lengths = [self.randint(min_length, max_length) for _ in directions]
        return self.place(
            [(i + dx * n, j + dy * n) for (dx, dy), n in zip(directions, lengths)]
        )

    def blob(self, i, j, radius, num_vertices):
        """Return a ring of ``num_vertices`` vertices whose radius varies sinusoidally."""
        vertices = []
        for index in range(num_vertices):
            angle = math.tau * index / num_vertices
            length = radius * (1 + 0.2 * math.sin(7 * angle)) * 64
            vertices.append(
                (
                    i + round(length * math.cos(angle)) / 64,
                    j + round(length * math.sin(angle)) / 64,
                )
            )
        return self.place(vertices)

    def members(self):
        """Return the rings of a random valid polygon or multipolygon."""
        (i, j), variant = self.corner(), self.randrange(6)
        width = self.randint(1, 4)
        height = self.randint(1, 4)
        box = self.place(text.rectangle(i, j, i + width, j + height))
        if variant == 0:
            return [[self.star(i, j)]]
        if variant == 1:
            return [[self.star(i, j, 2, 4), self.star(i, j, 1, 1)]]
        if variant == 2:
            return [
                [box],
                [self.place([(i, j), (i - height, j - 1), (i - 1, j - width - 1)])],
            ]
        return [[box[:3] if variant == 3 else box]]

    def redrawn(self, members):
        """Return equivalent WKT with random ring starts, orientations and redundant vertices."""

        def randomize_ring(ring):
            start = self.randrange(len(ring))
            ring = (ring[start:] + ring[:start])[:: self.choice([1, -1])]
            midpoint = tuple((a + b) / 2 for a, b in zip(*ring[:2]))
            return ring[:1] + self.choice([[], [], ring[:1], [midpoint]]) + ring[1:]

        shuffled = self.sample(members, len(members))
        return text.polygon(
            *([randomize_ring(ring) for ring in rings] for rings in shuffled)
        )

    def polygon(self):
        return self.redrawn(self.members())

    def tangle(self):
        """Return WKT for a random polygon that may be invalid."""

        def triangle():
            while not signed_area(
                (vertices := self.place(self.corner() for _ in "abc")) + vertices[:1]
            ):
                pass
            return vertices

        shell = self.place(text.rectangle(0, 0, self.size, self.size))
        choices = (
            [[self.walk(self.randint(3, 6))]],
            [[shell, *(triangle() for _ in range(self.randint(1, 3)))]],
            [[triangle(), triangle()]],
            [[triangle()], [triangle()]],
            [[shell, triangle()], [triangle()]],
        )
        return self.redrawn(self.choice(choices))

    def anything(self):
        def collection():
            members = [
                m for _ in "abc" for m in text.read(self.choice(generators)()).members
            ]
            return text.write(text.Shape("GEOMETRYCOLLECTION", members))

        generators = [self.point, self.line, self.line, self.polygon, self.polygon]
        return self.choice([*generators, collection])()
